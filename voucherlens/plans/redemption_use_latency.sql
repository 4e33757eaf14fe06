SELECT redeem_voucher_id, COUNT(*) AS n, CAST(MIN(date_diff('day', CAST(redeem_date AS DATE), voucher_use_date)) AS INTEGER) AS min_days, CAST(MAX(date_diff('day', CAST(redeem_date AS DATE), voucher_use_date)) AS INTEGER) AS max_days,
  AVG(date_diff('day', CAST(redeem_date AS DATE), voucher_use_date)) AS avg_days
FROM fact WHERE voucher_status = 'voucher_used' AND redeem_date IS NOT NULL AND voucher_use_date IS NOT NULL GROUP BY redeem_voucher_id
