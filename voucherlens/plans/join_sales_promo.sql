SELECT * FROM sales_promo
