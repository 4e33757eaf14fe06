SELECT transaction_id, COALESCE(sales_before_discount, 0) AS sales_before_discount, COALESCE(product_cogs, 0) AS product_cogs FROM bucket_sales
