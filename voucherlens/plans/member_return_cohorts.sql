, months AS (
  SELECT redeem_accountid AS member, redeem_month AS month, bool_or(voucher_status = 'voucher_used') AS used
  FROM fact WHERE redeem_accountid IS NOT NULL AND redeem_month IS NOT NULL GROUP BY ALL),
firsts AS (SELECT member, month AS first_month, used AS first_used FROM months
  QUALIFY row_number() OVER (PARTITION BY member ORDER BY month) = 1),
sizes AS (SELECT first_month, first_used, COUNT(*) AS members FROM firsts GROUP BY ALL)
SELECT first_month, first_used,
  CAST(date_diff('month', CAST(first_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_later,
  members, COUNT(*) AS active_members, COUNT(*) / members AS active_share
FROM firsts JOIN months USING (member) JOIN sizes USING (first_month, first_used)
GROUP BY first_month, first_used, month, members
