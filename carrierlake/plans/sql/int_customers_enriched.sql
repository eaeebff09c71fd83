SELECT c.customer_id, c.full_name, c.email, c.gender, c.age, c.state, c.city, c.signup_date,
       c.churn_date, c.is_churned, c.churn_reason,
       CAST(coalesce(c.churn_date, DATE '2024-12-31') - c.signup_date AS INTEGER) AS tenure_days,
       p.plan_id, p.plan_name, p.plan_type, p.monthly_fee, p.data_limit_gb, p.is_international,
       s.contract_length, s.auto_renew, s.start_date AS sub_start_date,
       c.updated_at, c.cdc_op, c.cdc_event_at, c._loaded_at
FROM stg_customers c
LEFT JOIN latest_subscription s ON s.customer_id = c.customer_id
LEFT JOIN stg_subscription_plans p ON p.plan_id = s.plan_id
