WITH paid AS (
  SELECT customer_id, CAST(date_trunc('month', billing_month) AS DATE) AS month, sum(total_amount) AS amount
  FROM stg_billing_records GROUP BY ALL
), first_paid AS (
  SELECT customer_id, min(month) AS first_month FROM paid GROUP BY customer_id
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM paid
), moves AS (
  SELECT coalesce(n.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS month, p.amount AS was, n.amount AS now,
         n.month = f.first_month AS is_new
  FROM paid n
  FULL JOIN paid p ON p.customer_id = n.customer_id AND p.month + INTERVAL 1 MONTH = n.month
  LEFT JOIN first_paid f ON f.customer_id = n.customer_id
)
SELECT month, coalesce(sum(was), 0) AS opening_revenue,
       coalesce(sum(now) FILTER (WHERE was IS NULL AND is_new), 0) AS new_revenue,
       coalesce(sum(now) FILTER (WHERE was IS NULL AND NOT is_new), 0) AS returning_revenue,
       coalesce(sum(now - was) FILTER (WHERE now > was), 0) AS expansion_revenue,
       coalesce(sum(was - now) FILTER (WHERE now < was), 0) AS contraction_revenue,
       coalesce(sum(was) FILTER (WHERE now IS NULL), 0) AS lost_revenue,
       coalesce(sum(now), 0) AS closing_revenue
FROM months LEFT JOIN moves USING (month)
GROUP BY month
