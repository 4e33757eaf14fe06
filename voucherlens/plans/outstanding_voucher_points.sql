SELECT redeem_accountid, COUNT(*) AS unused_vouchers, CAST(COALESCE(SUM(redeem_point), 0) AS BIGINT) AS unused_points,
  MAX(redeem_date) AS last_redeem_date
FROM fact WHERE voucher_status = 'voucher_unused' AND redeem_accountid IS NOT NULL GROUP BY redeem_accountid
