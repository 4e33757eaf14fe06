SELECT versions, COUNT(*) AS members FROM (SELECT customer_id, COUNT(*) AS versions FROM customer_history GROUP BY customer_id) GROUP BY versions
