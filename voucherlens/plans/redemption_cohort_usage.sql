SELECT redeem_month, COUNT(*) AS redemptions,
  COUNT(*) FILTER (WHERE voucher_status = 'voucher_used' AND voucher_use_date IS NOT NULL AND date_diff('day', CAST(redeem_date AS DATE), voucher_use_date) <= 30) AS used_within_30d,
  COUNT(*) FILTER (WHERE voucher_status = 'voucher_used' AND voucher_use_date IS NOT NULL AND date_diff('day', CAST(redeem_date AS DATE), voucher_use_date) <= 90) AS used_within_90d,
  COUNT(*) FILTER (WHERE voucher_status = 'voucher_used' AND voucher_use_date IS NOT NULL AND date_diff('day', CAST(redeem_date AS DATE), voucher_use_date) <= 30) / COUNT(*) AS share_30d
FROM fact WHERE redeem_month IS NOT NULL GROUP BY redeem_month
