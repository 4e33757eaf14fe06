SELECT redeem_month, redeem_date, redeem_time, voucher_use_date, redeem_order_id, redeem_customer_number, redeem_accountid, consent_date, redeem_voucher_id, redeem_product_name, redeem_promotion_name, redeem_voucher_code, redeem_point, voucher_status, used_transaction_id, used_month, used_date, used_store_code, used_store_type, used_brand, used_store_name, used_customer_id, sales_before_discount, allocated_sales_before_discount, sales_after_discount, allocated_sales_after_discount, qty, total_discount, voucher_discount, promotion_code_discount, bucket_product_cogs, allocated_product_cogs FROM fact
