-- The staged tables and the fact as common table expressions (DuckDB dialect) over the raw
-- tables, registered as views under their names. Strict ISO dates; trimming removes Unicode
-- white space. The other statements of this folder go on from here.
WITH RECURSIVE
stg_branch AS (SELECT store_code, brand, store_name, store_type FROM branch),
stg_bucket_sales AS (SELECT transaction_id, sales_before_discount, product_cogs FROM bucket_sales),
stg_customer AS (SELECT customer_history_id, customer_id, account_status, consent, CASE WHEN regexp_full_match(consent_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(consent_date, '%Y-%m-%d') AS DATE) END AS consent_date FROM customer_history),
stg_promocode_discount AS (SELECT store_code, ref_no, promotion_code_discount FROM promocode_discount),
stg_voucher AS (SELECT cart_id, voucher_code, CASE WHEN regexp_full_match(voucher_use_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(voucher_use_date, '%Y-%m-%d') AS DATE) END AS voucher_use_date FROM voucher_code),
stg_voucher_history AS (SELECT voucher_id, voucher_name, promotion_name_en FROM voucher_history),
stg_voucher_redemption AS (SELECT CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END AS payment_date, cart_id, customer_number, customer_id, voucher_id, point_cost, CASE WHEN regexp_full_match(date_create, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_create, '%Y-%m-%d') AS DATE) END AS date_create FROM voucher_redemption),
stg_voucher_sales AS (SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date, store_code, ref_no, sales_after_discount, qty, voucher_code, voucher_discount FROM voucher_sales),
receipt_promo AS (
    SELECT store_code, ref_no, CAST(SUM(promotion_code_discount) AS DECIMAL(18,4)) AS total_promo_discount
    FROM stg_promocode_discount GROUP BY store_code, ref_no),
sales_promo AS (
    SELECT s.*, CAST(COALESCE(p.total_promo_discount, 0) AS DECIMAL(18,4)) AS promotion_code_discount
    FROM stg_voucher_sales s
    LEFT JOIN receipt_promo p ON p.store_code = s.store_code AND p.ref_no = s.ref_no),
baskets AS (
    SELECT transaction_id, CAST(SUM(sales_before_discount) AS DECIMAL(18,4)) AS bucket_sales_before_discount,
           CAST(SUM(product_cogs) AS DECIMAL(18,4)) AS bucket_product_cogs
    FROM stg_bucket_sales GROUP BY transaction_id),
ranked_profiles AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY customer_history_id DESC) AS INTEGER) AS version_rank
    FROM stg_customer),
latest_profiles AS (
    SELECT customer_history_id, customer_id, account_status, consent, consent_date FROM ranked_profiles WHERE version_rank = 1),
joined AS (
    SELECT r.payment_date, r.cart_id, r.customer_number, r.customer_id, r.voucher_id, r.point_cost,
           h.voucher_name, h.promotion_name_en, b.brand, b.store_name, b.store_type, pr.consent_date AS profile_consent_date,
           c.voucher_code AS code, c.voucher_use_date,
           s.transaction_id AS sale_tid, s.customer_id AS buyer, s.transaction_date, s.store_code,
           s.sales_after_discount, s.qty, s.voucher_discount, s.promotion_code_discount AS promo,
           bs.bucket_sales_before_discount AS gross, bs.bucket_product_cogs AS cogs,
           COALESCE(s.voucher_discount, 0) + COALESCE(s.promotion_code_discount, 0) AS weight
    FROM stg_voucher_redemption r
    LEFT JOIN stg_voucher_history h ON h.voucher_id = r.voucher_id
    LEFT JOIN stg_voucher c ON c.cart_id = r.cart_id
    LEFT JOIN sales_promo s ON s.voucher_code = c.voucher_code
    LEFT JOIN stg_branch b ON b.store_code = s.store_code
    LEFT JOIN latest_profiles pr ON pr.customer_id = r.customer_id
    LEFT JOIN baskets bs ON regexp_replace(bs.transaction_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = regexp_replace(s.transaction_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
shared AS (
    SELECT *, SUM(weight) OVER (PARTITION BY sale_tid) AS transaction_total,
           CAST(weight AS DOUBLE) / NULLIF(CAST(SUM(weight) OVER (PARTITION BY sale_tid) AS DOUBLE), 0) AS share
    FROM joined),
fact AS (SELECT 
    strftime(payment_date, '%Y-%m') AS redeem_month,
    strftime(payment_date, '%Y-%m-%d') AS redeem_date,
    CASE WHEN payment_date IS NOT NULL THEN '00:00:00' END AS redeem_time,
    voucher_use_date,
    cart_id AS redeem_order_id,
    customer_number AS redeem_customer_number,
    customer_id AS redeem_accountid,
    strftime(profile_consent_date, '%Y-%m-%d') AS consent_date,
    voucher_id AS redeem_voucher_id,
    voucher_name AS redeem_product_name,
    promotion_name_en AS redeem_promotion_name,
    code AS redeem_voucher_code,
    point_cost AS redeem_point,
    CASE WHEN sale_tid IS NULL THEN 'voucher_unused' ELSE 'voucher_used' END AS voucher_status,
    regexp_replace(sale_tid, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS used_transaction_id,
    strftime(transaction_date, '%Y-%m') AS used_month,
    strftime(transaction_date, '%Y-%m-%d') AS used_date,
    store_code AS used_store_code,
    store_type AS used_store_type,
    brand AS used_brand,
    store_name AS used_store_name,
    buyer AS used_customer_id,
    CAST(COALESCE(gross, 0) AS DOUBLE) AS sales_before_discount,
    (sign((share * CAST(COALESCE(gross, 0) AS DOUBLE))) * floor(abs((share * CAST(COALESCE(gross, 0) AS DOUBLE))) * 100 + 0.5) / 100 + 0.0) AS allocated_sales_before_discount,
    CAST(COALESCE(sales_after_discount, 0) AS DOUBLE) AS sales_after_discount,
    (sign((share * CAST(COALESCE(sales_after_discount, 0) AS DOUBLE))) * floor(abs((share * CAST(COALESCE(sales_after_discount, 0) AS DOUBLE))) * 100 + 0.5) / 100 + 0.0) AS allocated_sales_after_discount,
    COALESCE(qty, 0) AS qty,
    CAST(weight AS DOUBLE) AS total_discount,
    CAST(COALESCE(voucher_discount, 0) AS DOUBLE) AS voucher_discount,
    CAST(COALESCE(promo, 0) AS DOUBLE) AS promotion_code_discount,
    CAST(round(COALESCE(cogs, 0), 2) AS DOUBLE) AS bucket_product_cogs,
    (sign((share * CAST(COALESCE(cogs, 0) AS DOUBLE))) * floor(abs((share * CAST(COALESCE(cogs, 0) AS DOUBLE))) * 100 + 0.5) / 100 + 0.0) AS allocated_product_cogs,
    sale_tid FROM shared)
