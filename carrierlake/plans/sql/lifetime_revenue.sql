SELECT customer_id,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS lifetime_revenue,
       CASE WHEN count(total_amount) = 0 THEN NULL ELSE CAST(CAST(sign(sum(total_amount)) * ((2 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(total_amount)) // (2 * count(total_amount))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_monthly_revenue,
       count(DISTINCT billing_month) AS active_months,
       count(*) FILTER (WHERE is_overdue) AS overdue_months,
       CASE WHEN count(data_used_gb) = 0 THEN NULL ELSE CAST(CAST(sign(sum(data_used_gb)) * ((2 * abs(CAST(sum(data_used_gb) * 100 AS HUGEINT)) + count(data_used_gb)) // (2 * count(data_used_gb))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_monthly_data_gb,
       CASE WHEN count(call_minutes_used) = 0 THEN NULL ELSE CAST(CAST(sign(sum(call_minutes_used)) * ((2 * abs(sum(call_minutes_used)) * 100 + count(call_minutes_used)) // (2 * count(call_minutes_used))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_monthly_minutes,
       CASE WHEN count(total_amount) = 0 THEN NULL ELSE CAST(CAST(sign(sum(total_amount)) * ((2 * 12 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(total_amount)) // (2 * count(total_amount))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) END AS annual_revenue_estimate
FROM fct_monthly_revenue
GROUP BY customer_id
