SELECT transaction_id, sales_before_discount, product_cogs FROM bucket_sales
