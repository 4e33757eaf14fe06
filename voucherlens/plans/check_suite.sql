, counts AS (
    SELECT 'not_null' AS check_name, 'redeem_order_id' AS column_name, (SELECT COUNT(*) FROM fact WHERE redeem_order_id IS NULL) AS failures
    UNION ALL SELECT 'unique', 'redeem_order_id', (SELECT COUNT(*) FROM (SELECT redeem_order_id FROM fact WHERE redeem_order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'relationships', 'used_transaction_id', (SELECT COUNT(*) FROM fact f WHERE f.used_transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_voucher_sales s WHERE s.transaction_id = f.used_transaction_id))
    UNION ALL SELECT 'not_null', 'redeem_voucher_code', (SELECT COUNT(*) FROM fact WHERE redeem_voucher_code IS NULL))
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
