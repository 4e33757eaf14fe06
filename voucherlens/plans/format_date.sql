SELECT payment_date, strftime(payment_date, '%Y-%m') AS month_label, strftime(payment_date, '%Y-%m-%d') AS day_label FROM (SELECT DISTINCT payment_date FROM stg_voucher_redemption)
