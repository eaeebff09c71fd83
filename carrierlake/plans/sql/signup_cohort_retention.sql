WITH served AS (
  SELECT * FROM active_month_spine WHERE billing_month <= DATE '2024-12-31'
), cohorts AS (
  SELECT customer_id, min(billing_month) AS cohort_month FROM served GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size,
         unnest(range(0, date_diff('month', cohort_month, DATE '2024-12-01') + 1)) AS months
  FROM cohorts GROUP BY cohort_month
), kept AS (
  SELECT cohort_month, date_diff('month', cohort_month, billing_month) AS months, count(*) AS n
  FROM cohorts JOIN served USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, CAST(months AS INTEGER) AS months_since_signup, cohort_size, coalesce(n, 0) AS retained,
       CAST(((20000 * coalesce(n, 0) + cohort_size) // (2 * cohort_size)) * 0.01 AS DECIMAL(5,2)) AS retention_pct
FROM sizes LEFT JOIN kept USING (cohort_month, months)
