SELECT store_code, COUNT(*) AS sale_rows FROM voucher_sales s WHERE NOT EXISTS (SELECT 1 FROM branch b WHERE b.store_code = s.store_code) GROUP BY store_code
