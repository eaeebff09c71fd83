WITH g AS (
  SELECT billing_month, plan_type, state,
         count(DISTINCT customer_id) AS active_customers,
         count(*) FILTER (WHERE is_churn_month) AS churned_customers,
         sum(total_amount) AS total_revenue,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS rev_cents,
         count(total_amount) AS n_amount,
         sum(coalesce(overage_charge, 0)) AS overage_revenue,
         count(*) FILTER (WHERE is_overdue) AS overdue_count,
         sum(CASE WHEN is_churn_month THEN total_amount ELSE 0 END) AS lost_revenue
  FROM fct_monthly_revenue
  GROUP BY billing_month, plan_type, state
)
SELECT billing_month, plan_type, state, active_customers, churned_customers,
       CAST(round(total_revenue, 2) AS DECIMAL(18,2)) AS total_revenue,
       CASE WHEN n_amount = 0 THEN NULL ELSE CAST(CAST(sign(rev_cents) * ((2 * abs(rev_cents) + n_amount) // (2 * n_amount)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS arpu,
       CAST(round(overage_revenue, 2) AS DECIMAL(18,2)) AS overage_revenue,
       overdue_count,
       CAST(round(coalesce(lost_revenue, 0), 2) AS DECIMAL(18,2)) AS lost_revenue,
       CASE WHEN active_customers = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * churned_customers + active_customers) // (2 * active_customers) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS churn_rate_pct,
       CASE WHEN active_customers = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * overdue_count + active_customers) // (2 * active_customers) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS overdue_rate_pct
FROM g
ORDER BY billing_month DESC NULLS FIRST, total_revenue DESC NULLS FIRST
