SELECT used_store_code, used_date, COUNT(*) AS vouchers_used, COUNT(DISTINCT used_transaction_id) AS transactions,
  CAST(COALESCE(SUM(CAST(allocated_sales_before_discount AS DECIMAL(20,2))), 0) AS DOUBLE) AS allocated_gross, CAST(COALESCE(SUM(CAST(allocated_sales_after_discount AS DECIMAL(20,2))), 0) AS DOUBLE) AS allocated_net,
  CAST(COALESCE(SUM(CAST(allocated_product_cogs AS DECIMAL(20,2))), 0) AS DOUBLE) AS allocated_cogs
FROM fact WHERE voucher_status = 'voucher_used' GROUP BY used_store_code, used_date
