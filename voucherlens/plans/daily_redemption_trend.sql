, daily AS (
  SELECT payment_date, COUNT(*) AS redemptions, CAST(COALESCE(SUM(point_cost), 0) AS BIGINT) AS points
  FROM stg_voucher_redemption WHERE payment_date IS NOT NULL GROUP BY payment_date)
SELECT d.payment_date, d.redemptions, d.points,
  CAST((SELECT SUM(e.redemptions) FROM daily e WHERE e.payment_date BETWEEN d.payment_date - INTERVAL 6 DAY AND d.payment_date) AS BIGINT) AS rolling_7d
FROM daily d
