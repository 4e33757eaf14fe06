SELECT redeem_order_id, COALESCE(used_transaction_id, '') AS used_transaction_id,
  COALESCE(used_store_name, '') AS used_store_name,
  COALESCE(CAST(allocated_product_cogs AS VARCHAR), '') AS allocated_product_cogs FROM fact
