SELECT 'customer_history' AS table_name, 'consent_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE consent_date IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE (CASE WHEN regexp_full_match(consent_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(consent_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS BIGINT) AS parsed_rows, CAST(COUNT(*) FILTER (WHERE consent_date IS NOT NULL AND (CASE WHEN regexp_full_match(consent_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(consent_date, '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT) AS failed_rows FROM customer_history UNION ALL SELECT 'voucher_redemption' AS table_name, 'payment_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE payment_date IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS BIGINT) AS parsed_rows, CAST(COUNT(*) FILTER (WHERE payment_date IS NOT NULL AND (CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT) AS failed_rows FROM voucher_redemption UNION ALL SELECT 'voucher_redemption' AS table_name, 'date_create' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE date_create IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE (CASE WHEN regexp_full_match(date_create, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_create, '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS BIGINT) AS parsed_rows, CAST(COUNT(*) FILTER (WHERE date_create IS NOT NULL AND (CASE WHEN regexp_full_match(date_create, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_create, '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT) AS failed_rows FROM voucher_redemption UNION ALL SELECT 'voucher_code' AS table_name, 'voucher_use_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE voucher_use_date IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE (CASE WHEN regexp_full_match(voucher_use_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(voucher_use_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS BIGINT) AS parsed_rows, CAST(COUNT(*) FILTER (WHERE voucher_use_date IS NOT NULL AND (CASE WHEN regexp_full_match(voucher_use_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(voucher_use_date, '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT) AS failed_rows FROM voucher_code UNION ALL SELECT 'voucher_sales' AS table_name, 'transaction_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) FILTER (WHERE (CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL) AS BIGINT) AS parsed_rows, CAST(COUNT(*) FILTER (WHERE transaction_date IS NOT NULL AND (CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT) AS failed_rows FROM voucher_sales
