SELECT c.customer_id, s.subscription_id, s.plan_id,
       CAST(p.monthly_fee AS DECIMAL(10,2)) AS monthly_fee,
       CAST(CASE WHEN coalesce(p.data_limit_gb, 0) = 0 THEN 30 ELSE p.data_limit_gb END AS DECIMAL(10,2)) AS data_limit_gb,
       coalesce(p.international = 1, false) AS is_international
FROM customers c
JOIN customer_subscriptions s ON s.customer_id = c.customer_id AND s._cdc_op IS DISTINCT FROM 'd' AND s.is_active = 1
JOIN subscription_plans p ON p.plan_id = s.plan_id AND p._cdc_op IS DISTINCT FROM 'd'
WHERE c._cdc_op IS DISTINCT FROM 'd' AND c.is_churned = 0
