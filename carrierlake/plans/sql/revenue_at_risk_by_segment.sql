WITH per_customer AS (
  SELECT customer_id, sum(total_amount) AS rev, count(total_amount) AS n FROM fct_monthly_revenue GROUP BY customer_id
), j AS (
  SELECT CASE WHEN d.churn_risk_score >= 50 THEN 'high' WHEN d.churn_risk_score >= 25 THEN 'medium' ELSE 'low' END AS risk_band,
         d.plan_type, d.state, d.churn_risk_score,
         CASE WHEN coalesce(r.n, 0) = 0 THEN CAST(0 AS DECIMAL(12,2))
              ELSE CAST(CAST(sign(r.rev) * ((2 * abs(CAST(r.rev * 100 AS HUGEINT)) + r.n) // (2 * r.n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS monthly
  FROM dim_customers d LEFT JOIN per_customer r ON r.customer_id = d.customer_id
  WHERE NOT d.is_churned
)
SELECT risk_band, plan_type, state, count(*) AS customers,
       CAST(sum(monthly) AS DECIMAL(18,2)) AS monthly_revenue_at_risk,
       CAST(CAST(sign(sum(churn_risk_score)) * ((2 * abs(sum(churn_risk_score)) * 100 + count(churn_risk_score)) // (2 * count(churn_risk_score))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_risk_score
FROM j
GROUP BY risk_band, plan_type, state
