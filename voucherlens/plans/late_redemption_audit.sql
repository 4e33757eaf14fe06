SELECT date_create, COUNT(*) AS rows, COUNT(*) FILTER (WHERE date_create > payment_date) AS late_rows,
  CAST(MAX(CASE WHEN date_create > payment_date THEN date_diff('day', payment_date, date_create) END) AS INTEGER) AS max_lag_days
FROM stg_voucher_redemption GROUP BY date_create
