WITH c AS (SELECT * FROM customers WHERE _cdc_op IS DISTINCT FROM 'd'),
     p AS (SELECT * FROM subscription_plans WHERE _cdc_op IS DISTINCT FROM 'd'),
     s AS (SELECT * FROM customer_subscriptions WHERE _cdc_op IS DISTINCT FROM 'd'),
     u AS (SELECT * FROM usage_records WHERE _cdc_op IS DISTINCT FROM 'd'),
     b AS (SELECT * FROM billing_records WHERE _cdc_op IS DISTINCT FROM 'd'),
     t AS (SELECT * FROM support_tickets WHERE _cdc_op IS DISTINCT FROM 'd'),
     n AS (SELECT * FROM network_quality WHERE _cdc_op IS DISTINCT FROM 'd')
SELECT 'customers' AS table_name, 'unique' AS rule, 'email' AS column_name, customer_id AS row_key FROM c
  WHERE lower(trim(email)) IN (SELECT lower(trim(email)) FROM c WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'usage_records', 'unique', 'customer_id,billing_month', CAST(usage_id AS VARCHAR) FROM u
  WHERE (customer_id, billing_month) IN (SELECT (customer_id, billing_month) FROM u GROUP BY customer_id, billing_month HAVING count(*) > 1)
UNION ALL SELECT 'customers', 'not_null', 'customer_id', customer_id FROM c WHERE customer_id IS NULL
UNION ALL SELECT 'customers', 'not_null', 'first_name', customer_id FROM c WHERE first_name IS NULL
UNION ALL SELECT 'customers', 'not_null', 'last_name', customer_id FROM c WHERE last_name IS NULL
UNION ALL SELECT 'customers', 'not_null', 'signup_date', customer_id FROM c WHERE signup_date IS NULL
UNION ALL SELECT 'customers', 'not_null', 'is_churned', customer_id FROM c WHERE is_churned IS NULL
UNION ALL SELECT 'subscription_plans', 'not_null', 'plan_id', CAST(plan_id AS VARCHAR) FROM p WHERE plan_id IS NULL
UNION ALL SELECT 'subscription_plans', 'not_null', 'plan_name', CAST(plan_id AS VARCHAR) FROM p WHERE plan_name IS NULL
UNION ALL SELECT 'subscription_plans', 'not_null', 'plan_type', CAST(plan_id AS VARCHAR) FROM p WHERE plan_type IS NULL
UNION ALL SELECT 'subscription_plans', 'not_null', 'monthly_fee', CAST(plan_id AS VARCHAR) FROM p WHERE monthly_fee IS NULL
UNION ALL SELECT 'customer_subscriptions', 'not_null', 'customer_id', CAST(subscription_id AS VARCHAR) FROM s WHERE customer_id IS NULL
UNION ALL SELECT 'customer_subscriptions', 'not_null', 'plan_id', CAST(subscription_id AS VARCHAR) FROM s WHERE plan_id IS NULL
UNION ALL SELECT 'customer_subscriptions', 'not_null', 'start_date', CAST(subscription_id AS VARCHAR) FROM s WHERE start_date IS NULL
UNION ALL SELECT 'customer_subscriptions', 'not_null', 'is_active', CAST(subscription_id AS VARCHAR) FROM s WHERE is_active IS NULL
UNION ALL SELECT 'usage_records', 'not_null', 'customer_id', CAST(usage_id AS VARCHAR) FROM u WHERE customer_id IS NULL
UNION ALL SELECT 'usage_records', 'not_null', 'billing_month', CAST(usage_id AS VARCHAR) FROM u WHERE billing_month IS NULL
UNION ALL SELECT 'billing_records', 'not_null', 'customer_id', CAST(bill_id AS VARCHAR) FROM b WHERE customer_id IS NULL
UNION ALL SELECT 'billing_records', 'not_null', 'billing_month', CAST(bill_id AS VARCHAR) FROM b WHERE billing_month IS NULL
UNION ALL SELECT 'billing_records', 'not_null', 'base_charge', CAST(bill_id AS VARCHAR) FROM b WHERE base_charge IS NULL
UNION ALL SELECT 'billing_records', 'not_null', 'total_amount', CAST(bill_id AS VARCHAR) FROM b WHERE total_amount IS NULL
UNION ALL SELECT 'support_tickets', 'not_null', 'customer_id', CAST(ticket_id AS VARCHAR) FROM t WHERE customer_id IS NULL
UNION ALL SELECT 'support_tickets', 'not_null', 'ticket_date', CAST(ticket_id AS VARCHAR) FROM t WHERE ticket_date IS NULL
UNION ALL SELECT 'support_tickets', 'not_null', 'category', CAST(ticket_id AS VARCHAR) FROM t WHERE category IS NULL
UNION ALL SELECT 'network_quality', 'not_null', 'customer_id', CAST(nq_id AS VARCHAR) FROM n WHERE customer_id IS NULL
UNION ALL SELECT 'network_quality', 'not_null', 'event_date', CAST(nq_id AS VARCHAR) FROM n WHERE event_date IS NULL
UNION ALL SELECT 'customers', 'domain', 'gender', customer_id FROM c WHERE gender NOT IN ('Male', 'Female', 'Other')
UNION ALL SELECT 'subscription_plans', 'domain', 'plan_type', CAST(plan_id AS VARCHAR) FROM p WHERE plan_type NOT IN ('Prepaid', 'Postpaid')
UNION ALL SELECT 'billing_records', 'domain', 'payment_status', CAST(bill_id AS VARCHAR) FROM b WHERE payment_status NOT IN ('Paid', 'Pending', 'Overdue', 'Waived')
UNION ALL SELECT 'support_tickets', 'domain', 'category', CAST(ticket_id AS VARCHAR) FROM t WHERE category NOT IN ('Billing', 'Network', 'Device', 'Account', 'Other')
UNION ALL SELECT 'support_tickets', 'domain', 'priority', CAST(ticket_id AS VARCHAR) FROM t WHERE priority NOT IN ('Low', 'Medium', 'High', 'Critical')
UNION ALL SELECT 'support_tickets', 'domain', 'status', CAST(ticket_id AS VARCHAR) FROM t WHERE status NOT IN ('Open', 'In Progress', 'Resolved', 'Closed')
UNION ALL SELECT 'customers', 'length', 'customer_id', customer_id FROM c WHERE length(customer_id) > 20
UNION ALL SELECT 'customers', 'length', 'first_name', customer_id FROM c WHERE length(first_name) > 50
UNION ALL SELECT 'customers', 'length', 'last_name', customer_id FROM c WHERE length(last_name) > 50
UNION ALL SELECT 'customers', 'length', 'email', customer_id FROM c WHERE length(email) > 100
UNION ALL SELECT 'customers', 'length', 'city', customer_id FROM c WHERE length(city) > 100
UNION ALL SELECT 'customers', 'length', 'churn_reason', customer_id FROM c WHERE length(churn_reason) > 255
UNION ALL SELECT 'customer_subscriptions', 'length', 'customer_id', CAST(subscription_id AS VARCHAR) FROM s WHERE length(customer_id) > 20
UNION ALL SELECT 'usage_records', 'length', 'customer_id', CAST(usage_id AS VARCHAR) FROM u WHERE length(customer_id) > 20
UNION ALL SELECT 'billing_records', 'length', 'customer_id', CAST(bill_id AS VARCHAR) FROM b WHERE length(customer_id) > 20
UNION ALL SELECT 'support_tickets', 'length', 'customer_id', CAST(ticket_id AS VARCHAR) FROM t WHERE length(customer_id) > 20
UNION ALL SELECT 'network_quality', 'length', 'customer_id', CAST(nq_id AS VARCHAR) FROM n WHERE length(customer_id) > 20
UNION ALL SELECT 'customer_subscriptions', 'foreign_key', 'customer_id', CAST(subscription_id AS VARCHAR) FROM s WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c)
UNION ALL SELECT 'customer_subscriptions', 'foreign_key', 'plan_id', CAST(subscription_id AS VARCHAR) FROM s WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM p)
UNION ALL SELECT 'usage_records', 'foreign_key', 'customer_id', CAST(usage_id AS VARCHAR) FROM u WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c)
UNION ALL SELECT 'billing_records', 'foreign_key', 'customer_id', CAST(bill_id AS VARCHAR) FROM b WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c)
UNION ALL SELECT 'support_tickets', 'foreign_key', 'customer_id', CAST(ticket_id AS VARCHAR) FROM t WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c)
UNION ALL SELECT 'network_quality', 'foreign_key', 'customer_id', CAST(nq_id AS VARCHAR) FROM n WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c)
