SELECT customer_id, customer_history_id, account_status, consent, consent_date FROM latest_profiles
