SELECT 'branch' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM branch) AS rows, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM branch)) AS distinct_rows, (SELECT COUNT(*) FROM branch) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM branch)) AS repeated_rows UNION ALL SELECT 'voucher_history' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM voucher_history) AS rows, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM voucher_history)) AS distinct_rows, (SELECT COUNT(*) FROM voucher_history) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM voucher_history)) AS repeated_rows UNION ALL SELECT 'customer_history' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM customer_history) AS rows, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM customer_history)) AS distinct_rows, (SELECT COUNT(*) FROM customer_history) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_history)) AS repeated_rows UNION ALL SELECT 'voucher_redemption' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM voucher_redemption) AS rows, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM voucher_redemption)) AS distinct_rows, (SELECT COUNT(*) FROM voucher_redemption) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM voucher_redemption)) AS repeated_rows UNION ALL SELECT 'voucher_code' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM voucher_code) AS rows, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM voucher_code)) AS distinct_rows, (SELECT COUNT(*) FROM voucher_code) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM voucher_code)) AS repeated_rows UNION ALL SELECT 'voucher_sales' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM voucher_sales) AS rows, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM voucher_sales)) AS distinct_rows, (SELECT COUNT(*) FROM voucher_sales) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM voucher_sales)) AS repeated_rows UNION ALL SELECT 'promocode_discount' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM promocode_discount) AS rows, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM promocode_discount)) AS distinct_rows, (SELECT COUNT(*) FROM promocode_discount) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM promocode_discount)) AS repeated_rows UNION ALL SELECT 'bucket_sales' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM bucket_sales) AS rows, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM bucket_sales)) AS distinct_rows, (SELECT COUNT(*) FROM bucket_sales) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bucket_sales)) AS repeated_rows
