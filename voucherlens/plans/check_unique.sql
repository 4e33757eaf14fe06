SELECT redeem_order_id, COUNT(*) AS n FROM fact WHERE redeem_order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
