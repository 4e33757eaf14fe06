SELECT cart_id AS redeem_order_id, share FROM shared
