SELECT f.redeem_order_id, f.used_transaction_id FROM fact f WHERE f.used_transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_voucher_sales s WHERE s.transaction_id = f.used_transaction_id)
