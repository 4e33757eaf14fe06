SELECT customer_history_id, customer_id, account_status, consent, CASE WHEN regexp_full_match(consent_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(consent_date, '%Y-%m-%d') AS DATE) END AS consent_date FROM customer_history
