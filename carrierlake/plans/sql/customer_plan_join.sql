SELECT s.subscription_id, s.customer_id, CAST(c.is_churned AS SMALLINT) AS is_churned, s.plan_id, p.plan_type,
       CAST(p.monthly_fee AS DECIMAL(10,2)) AS monthly_fee
FROM customer_subscriptions s
JOIN customers c ON c.customer_id = s.customer_id AND c._cdc_op IS DISTINCT FROM 'd'
JOIN subscription_plans p ON p.plan_id = s.plan_id AND p._cdc_op IS DISTINCT FROM 'd'
WHERE s._cdc_op IS DISTINCT FROM 'd'
