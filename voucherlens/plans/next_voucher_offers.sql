, has AS (SELECT DISTINCT customer_id, voucher_id FROM stg_voucher_redemption
  WHERE customer_id IS NOT NULL AND voucher_id IN (SELECT voucher_id FROM stg_voucher_history)),
sizes AS (SELECT voucher_id, COUNT(*) AS members FROM has GROUP BY voucher_id),
together AS (SELECT a.voucher_id AS a, b.voucher_id AS b, COUNT(*) AS members
  FROM has a JOIN has b ON a.customer_id = b.customer_id AND a.voucher_id <> b.voucher_id GROUP BY ALL),
alike AS (SELECT a, b, t.members / sqrt(sa.members * sb.members) AS likeness
  FROM together t JOIN sizes sa ON sa.voucher_id = a JOIN sizes sb ON sb.voucher_id = b),
scores AS (SELECT customer_id, b AS voucher_id, round(SUM(likeness), 9) AS score FROM has JOIN alike ON a = voucher_id
  WHERE customer_id IN (SELECT customer_id FROM latest_profiles WHERE consent = 'Yes') GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, voucher_id) AS INTEGER) AS offer_rank,
  voucher_id, score
FROM scores s ANTI JOIN has USING (customer_id, voucher_id) WHERE score > 0 QUALIFY offer_rank <= 3
