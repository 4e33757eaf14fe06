SELECT 'redeem_order_id' AS checked_column, redeem_order_id, redeem_voucher_code FROM fact WHERE redeem_order_id IS NULL
UNION ALL SELECT 'redeem_voucher_code', redeem_order_id, redeem_voucher_code FROM fact WHERE redeem_voucher_code IS NULL
