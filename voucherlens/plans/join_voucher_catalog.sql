SELECT r.cart_id, r.voucher_id, h.voucher_name, h.promotion_name_en
FROM stg_voucher_redemption r LEFT JOIN stg_voucher_history h ON h.voucher_id = r.voucher_id
