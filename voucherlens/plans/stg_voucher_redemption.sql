SELECT CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END AS payment_date, cart_id, customer_number, customer_id, voucher_id, point_cost, CASE WHEN regexp_full_match(date_create, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_create, '%Y-%m-%d') AS DATE) END AS date_create FROM voucher_redemption
