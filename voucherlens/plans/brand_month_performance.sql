SELECT used_brand, used_month, COUNT(*) AS vouchers_used, CAST(COALESCE(SUM(redeem_point), 0) AS BIGINT) AS points,
  CAST(COALESCE(SUM(CAST(voucher_discount AS DECIMAL(20,4))), 0) AS DOUBLE) AS voucher_discount, CAST(COALESCE(SUM(CAST(allocated_sales_after_discount AS DECIMAL(20,2))), 0) AS DOUBLE) AS allocated_net
FROM fact WHERE voucher_status = 'voucher_used' GROUP BY used_brand, used_month
