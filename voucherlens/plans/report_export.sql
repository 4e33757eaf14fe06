SELECT COALESCE(CAST(redeem_month AS VARCHAR), '') AS redeem_month, COALESCE(CAST(redeem_date AS VARCHAR), '') AS redeem_date, COALESCE(CAST(redeem_time AS VARCHAR), '') AS redeem_time, COALESCE(strftime(voucher_use_date, '%Y-%m-%d'), '') AS voucher_use_date, COALESCE(CAST(redeem_order_id AS VARCHAR), '') AS redeem_order_id, COALESCE(CAST(redeem_customer_number AS VARCHAR), '') AS redeem_customer_number, COALESCE(CAST(redeem_accountid AS VARCHAR), '') AS redeem_accountid, COALESCE(CAST(consent_date AS VARCHAR), '') AS consent_date, COALESCE(CAST(redeem_voucher_id AS VARCHAR), '') AS redeem_voucher_id, COALESCE(CAST(redeem_product_name AS VARCHAR), '') AS redeem_product_name, COALESCE(CAST(redeem_promotion_name AS VARCHAR), '') AS redeem_promotion_name, COALESCE(CAST(redeem_voucher_code AS VARCHAR), '') AS redeem_voucher_code, COALESCE(CAST(redeem_point AS VARCHAR), '') AS redeem_point, COALESCE(CAST(voucher_status AS VARCHAR), '') AS voucher_status, COALESCE(CAST(used_transaction_id AS VARCHAR), '') AS used_transaction_id, COALESCE(CAST(used_month AS VARCHAR), '') AS used_month, COALESCE(CAST(used_date AS VARCHAR), '') AS used_date, COALESCE(CAST(used_store_code AS VARCHAR), '') AS used_store_code, COALESCE(CAST(used_store_type AS VARCHAR), '') AS used_store_type, COALESCE(CAST(used_brand AS VARCHAR), '') AS used_brand, COALESCE(CAST(used_store_name AS VARCHAR), '') AS used_store_name, COALESCE(CAST(used_customer_id AS VARCHAR), '') AS used_customer_id, COALESCE(CAST(sales_before_discount AS VARCHAR), '') AS sales_before_discount, COALESCE(CAST(allocated_sales_before_discount AS VARCHAR), '') AS allocated_sales_before_discount, COALESCE(CAST(sales_after_discount AS VARCHAR), '') AS sales_after_discount, COALESCE(CAST(allocated_sales_after_discount AS VARCHAR), '') AS allocated_sales_after_discount, COALESCE(CAST(qty AS VARCHAR), '') AS qty, COALESCE(CAST(total_discount AS VARCHAR), '') AS total_discount, COALESCE(CAST(voucher_discount AS VARCHAR), '') AS voucher_discount, COALESCE(CAST(promotion_code_discount AS VARCHAR), '') AS promotion_code_discount, COALESCE(CAST(bucket_product_cogs AS VARCHAR), '') AS bucket_product_cogs, COALESCE(CAST(allocated_product_cogs AS VARCHAR), '') AS allocated_product_cogs FROM fact ORDER BY redeem_date ASC NULLS FIRST, redeem_order_id ASC NULLS FIRST
