SELECT raw_text, CASE WHEN CASE WHEN regexp_full_match(raw_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(raw_text, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN '00:00:00' END AS redeem_time FROM (SELECT DISTINCT payment_date AS raw_text FROM voucher_redemption)
