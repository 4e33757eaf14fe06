SELECT cart_id, voucher_code, CASE WHEN regexp_full_match(voucher_use_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(voucher_use_date, '%Y-%m-%d') AS DATE) END AS voucher_use_date FROM voucher_code
