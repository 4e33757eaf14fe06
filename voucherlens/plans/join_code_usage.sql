SELECT r.cart_id, c.voucher_code, s.transaction_id, s.transaction_date, s.store_code, s.ref_no,
       s.voucher_discount, s.promotion_code_discount
FROM stg_voucher_redemption r LEFT JOIN stg_voucher c ON c.cart_id = r.cart_id
LEFT JOIN sales_promo s ON s.voucher_code = c.voucher_code
