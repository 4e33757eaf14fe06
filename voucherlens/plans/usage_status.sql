SELECT c.cart_id, c.voucher_code, s.transaction_id,
       CASE WHEN s.transaction_id IS NOT NULL THEN 'voucher_used' ELSE 'voucher_unused' END AS voucher_status
FROM stg_voucher c LEFT JOIN stg_voucher_sales s ON s.voucher_code = c.voucher_code
