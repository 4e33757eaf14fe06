SELECT redeem_voucher_id, COUNT(*) AS used_rows,
  COUNT(*) FILTER (WHERE used_customer_id IS NOT NULL AND redeem_accountid IS NOT NULL AND used_customer_id <> redeem_accountid) AS gifted_rows,
  COUNT(*) FILTER (WHERE used_customer_id IS NOT NULL AND redeem_accountid IS NOT NULL AND used_customer_id <> redeem_accountid) / COUNT(*) AS gifted_share
FROM fact WHERE voucher_status = 'voucher_used' GROUP BY redeem_voucher_id
