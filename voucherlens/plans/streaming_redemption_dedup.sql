SELECT CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END AS payment_date, COUNT(*) AS redemptions, CAST(COALESCE(SUM(point_cost), 0) AS BIGINT) AS points
FROM (SELECT DISTINCT * FROM voucher_redemption) GROUP BY 1
