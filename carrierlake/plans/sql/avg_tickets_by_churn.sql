WITH per_customer AS (
  SELECT c.is_churned, coalesce(t.n, 0) AS n
  FROM customers c
  LEFT JOIN (SELECT customer_id, count(*) AS n FROM support_tickets WHERE _cdc_op IS DISTINCT FROM 'd'
             GROUP BY customer_id) t ON t.customer_id = c.customer_id
  WHERE c._cdc_op IS DISTINCT FROM 'd'
)
SELECT is_churned,
       CAST(CAST((2 * sum(n) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_tickets
FROM per_customer
GROUP BY is_churned
