SELECT redeem_date, redeem_order_id, redeem_voucher_code, voucher_status FROM fact ORDER BY redeem_date ASC NULLS FIRST, redeem_order_id ASC NULLS FIRST
