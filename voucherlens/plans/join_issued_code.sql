SELECT r.cart_id, r.customer_id, r.voucher_id, c.voucher_code, c.voucher_use_date
FROM stg_voucher_redemption r LEFT JOIN stg_voucher c ON c.cart_id = r.cart_id
