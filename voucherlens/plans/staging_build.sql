SELECT 'stg_branch' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT store_code, brand, store_name, store_type FROM branch) UNION ALL SELECT 'stg_bucket_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT transaction_id, sales_before_discount, product_cogs FROM bucket_sales) UNION ALL SELECT 'stg_customer' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT customer_history_id, customer_id, account_status, consent, CASE WHEN regexp_full_match(consent_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(consent_date, '%Y-%m-%d') AS DATE) END AS consent_date FROM customer_history) UNION ALL SELECT 'stg_promocode_discount' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT store_code, ref_no, promotion_code_discount FROM promocode_discount) UNION ALL SELECT 'stg_voucher' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT cart_id, voucher_code, CASE WHEN regexp_full_match(voucher_use_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(voucher_use_date, '%Y-%m-%d') AS DATE) END AS voucher_use_date FROM voucher_code) UNION ALL SELECT 'stg_voucher_history' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT voucher_id, voucher_name, promotion_name_en FROM voucher_history) UNION ALL SELECT 'stg_voucher_redemption' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END AS payment_date, cart_id, customer_number, customer_id, voucher_id, point_cost, CASE WHEN regexp_full_match(date_create, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_create, '%Y-%m-%d') AS DATE) END AS date_create FROM voucher_redemption) UNION ALL SELECT 'stg_voucher_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date, store_code, ref_no, sales_after_discount, qty, voucher_code, voucher_discount FROM voucher_sales)
