SELECT redeem_order_id, sale_tid AS transaction_id, allocated_product_cogs FROM fact
