, members AS (
  SELECT customer_id, strftime(MAX(payment_date), '%Y-%m-%d') AS last_day, COUNT(DISTINCT cart_id) AS redemptions,
    round(COALESCE(SUM(CAST(share * CAST(COALESCE(sales_after_discount, 0) AS DOUBLE) AS DECIMAL(28,12))), 0), 4) AS net
  FROM shared WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT m.customer_id AS redeem_accountid, last_day AS last_redeem_date, redemptions, CAST(net AS DOUBLE) AS net_sales,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_day NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY redemptions) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY net) - 1) // COUNT(*) OVER () AS INTEGER) AS sales_score,
  consent
FROM members m LEFT JOIN latest_profiles p ON p.customer_id = m.customer_id
