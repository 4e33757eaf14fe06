SELECT 'branch' AS table_name, 'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS row_count FROM branch UNION ALL SELECT 'voucher_history' AS table_name, 'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS row_count FROM voucher_history UNION ALL SELECT 'customer_history' AS table_name, 'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS row_count FROM customer_history UNION ALL SELECT 'voucher_redemption' AS table_name, 'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS row_count FROM voucher_redemption UNION ALL SELECT 'voucher_code' AS table_name, 'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS row_count FROM voucher_code UNION ALL SELECT 'voucher_sales' AS table_name, 'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS row_count FROM voucher_sales UNION ALL SELECT 'promocode_discount' AS table_name, 'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS row_count FROM promocode_discount UNION ALL SELECT 'bucket_sales' AS table_name, 'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS row_count FROM bucket_sales
