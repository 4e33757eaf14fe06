SELECT cart_id AS redeem_order_id, sale_tid AS transaction_id, CAST(weight AS DOUBLE) AS total_discount, CAST(transaction_total AS DOUBLE) AS transaction_total FROM shared
