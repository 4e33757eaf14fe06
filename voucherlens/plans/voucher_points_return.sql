SELECT redeem_voucher_id, COUNT(*) AS redemptions, COUNT(*) FILTER (WHERE voucher_status = 'voucher_used') AS used,
  CAST(COALESCE(SUM(redeem_point), 0) AS BIGINT) AS points, CAST(COALESCE(SUM(CAST(voucher_discount AS DECIMAL(20,4))), 0) AS DOUBLE) AS voucher_discount,
  CAST(COALESCE(SUM(CAST(allocated_sales_after_discount AS DECIMAL(20,2))), 0) AS DOUBLE) AS allocated_net,
  CAST(COALESCE(SUM(CAST(allocated_sales_after_discount AS DECIMAL(20,2))), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(redeem_point), 0) AS DOUBLE), 0) AS net_per_point
FROM fact GROUP BY redeem_voucher_id
