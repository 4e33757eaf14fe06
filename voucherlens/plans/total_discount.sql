SELECT transaction_id, voucher_code,
       CAST(COALESCE(voucher_discount, 0) + COALESCE(promotion_code_discount, 0) AS DECIMAL(18,4)) AS total_discount
FROM sales_promo
