, 
pairs AS (
    SELECT DISTINCT r.customer_id AS a, s.customer_id AS b
    FROM voucher_redemption r
    JOIN voucher_code k ON k.cart_id = r.cart_id
    JOIN voucher_sales s ON s.voucher_code = k.voucher_code
    WHERE r.customer_id IS NOT NULL AND s.customer_id IS NOT NULL AND r.customer_id <> s.customer_id),
edges AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(node, other) AS (
    SELECT a, b FROM edges
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other)
SELECT node AS customer_id, LEAST(node, MIN(other)) AS component_id,
       COUNT(DISTINCT other) + CASE WHEN COUNT(*) FILTER (WHERE other = node) = 0 THEN 1 ELSE 0 END AS component_size
FROM reach GROUP BY node
