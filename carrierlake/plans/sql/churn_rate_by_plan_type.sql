SELECT plan_type, count(*) AS total, CAST(sum(is_churned) AS BIGINT) AS churned,
       CAST(CAST(sign(sum(is_churned)) * ((2 * 1000 * abs(sum(is_churned)) + count(*)) // (2 * count(*))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(5,1)) AS churn_pct
FROM customer_plan_join
GROUP BY plan_type
