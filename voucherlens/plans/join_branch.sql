SELECT s.transaction_id, s.voucher_code, s.store_code, b.brand, b.store_name, b.store_type
FROM stg_voucher_sales s LEFT JOIN stg_branch b ON b.store_code = s.store_code
