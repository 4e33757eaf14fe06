SELECT r.cart_id, r.customer_id, p.customer_history_id, p.account_status, p.consent, p.consent_date
FROM stg_voucher_redemption r LEFT JOIN latest_profiles p ON p.customer_id = r.customer_id
