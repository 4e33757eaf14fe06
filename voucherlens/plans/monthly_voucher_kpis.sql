SELECT redeem_month, redeem_voucher_id, COUNT(*) AS redemptions, COUNT(*) FILTER (WHERE voucher_status = 'voucher_used') AS used,
  CAST(COALESCE(SUM(redeem_point), 0) AS BIGINT) AS points, CAST(COALESCE(SUM(CAST(allocated_sales_before_discount AS DECIMAL(20,2))), 0) AS DOUBLE) AS allocated_gross,
  CAST(COALESCE(SUM(CAST(allocated_sales_after_discount AS DECIMAL(20,2))), 0) AS DOUBLE) AS allocated_net, CAST(COALESCE(SUM(CAST(allocated_product_cogs AS DECIMAL(20,2))), 0) AS DOUBLE) AS allocated_cogs
FROM fact GROUP BY redeem_month, redeem_voucher_id
