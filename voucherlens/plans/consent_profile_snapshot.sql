SELECT account_status, consent, COUNT(*) AS members, COUNT(consent_date) AS dated FROM latest_profiles GROUP BY account_status, consent
