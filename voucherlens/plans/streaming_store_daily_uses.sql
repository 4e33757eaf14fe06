SELECT store_code, COALESCE(CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(transaction_date, '%m/%d/%Y') AS DATE) END) AS sale_date, COUNT(*) AS uses,
  CAST(COALESCE(SUM(voucher_discount), 0) AS DECIMAL(18,4)) AS voucher_discount
FROM voucher_sales GROUP BY 1, 2
