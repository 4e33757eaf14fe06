SELECT transaction_id, customer_id, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date, store_code, ref_no, sales_after_discount, qty, voucher_code, voucher_discount FROM voucher_sales
