, spent AS (SELECT DISTINCT used_transaction_id AS purchase, redeem_voucher_id AS product FROM fact
  WHERE used_transaction_id IS NOT NULL AND redeem_voucher_id IS NOT NULL),
totals AS (SELECT product, COUNT(*) AS purchases FROM spent GROUP BY product)
SELECT a.product AS voucher_id_a, b.product AS voucher_id_b, COUNT(*) AS purchases_together,
  ta.purchases AS purchases_a, tb.purchases AS purchases_b,
  COUNT(*) * (SELECT COUNT(DISTINCT purchase) FROM spent) / (ta.purchases * tb.purchases) AS lift
FROM spent a JOIN spent b ON a.purchase = b.purchase AND a.product < b.product
JOIN totals ta ON ta.product = a.product JOIN totals tb ON tb.product = b.product
GROUP BY a.product, b.product, ta.purchases, tb.purchases
