, per AS (
  SELECT redeem_month, redeem_voucher_id, CAST(COALESCE(SUM(CAST(allocated_sales_after_discount AS DECIMAL(20,2))), 0) AS DOUBLE) AS allocated_net
  FROM fact WHERE redeem_month IS NOT NULL AND redeem_voucher_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY redeem_month ORDER BY allocated_net DESC, redeem_voucher_id ASC) AS INTEGER) AS position FROM per)
SELECT redeem_month, position, redeem_voucher_id, allocated_net FROM ranked WHERE position <= 5
