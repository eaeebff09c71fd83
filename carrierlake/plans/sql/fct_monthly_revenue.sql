SELECT b.bill_id, b.customer_id, b.billing_month, b.base_charge, b.overage_charge, b.discount_amount,
       b.total_amount, b.payment_status, b.is_overdue,
       u.data_used_gb, u.call_minutes_used,
       p.plan_type, c.state,
       coalesce(date_trunc('month', c.churn_date) = date_trunc('month', b.billing_month), false) AS is_churn_month
FROM stg_billing_records b
LEFT JOIN (
  SELECT customer_id, billing_month, data_used_gb, call_minutes_used FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, billing_month ORDER BY usage_id DESC) AS rn
    FROM stg_usage_records) WHERE rn = 1
) u ON u.customer_id = b.customer_id AND u.billing_month = b.billing_month
LEFT JOIN latest_subscription_any s ON s.customer_id = b.customer_id
LEFT JOIN stg_subscription_plans p ON p.plan_id = s.plan_id
LEFT JOIN stg_customers c ON c.customer_id = b.customer_id
