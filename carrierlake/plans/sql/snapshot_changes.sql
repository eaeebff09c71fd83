SELECT 'customers' AS target_table, customer_id AS row_key, 'r' AS op, CAST(-1 AS BIGINT) AS "offset", _cdc_ts AS cdc_ts FROM customers WHERE _cdc_op IS DISTINCT FROM 'd'
UNION ALL SELECT 'subscription_plans', CAST(plan_id AS VARCHAR), 'r', -1, _cdc_ts FROM subscription_plans WHERE _cdc_op IS DISTINCT FROM 'd'
UNION ALL SELECT 'customer_subscriptions', CAST(subscription_id AS VARCHAR), 'r', -1, _cdc_ts FROM customer_subscriptions WHERE _cdc_op IS DISTINCT FROM 'd'
UNION ALL SELECT 'usage_records', CAST(usage_id AS VARCHAR), 'r', -1, _cdc_ts FROM usage_records WHERE _cdc_op IS DISTINCT FROM 'd'
UNION ALL SELECT 'billing_records', CAST(bill_id AS VARCHAR), 'r', -1, _cdc_ts FROM billing_records WHERE _cdc_op IS DISTINCT FROM 'd'
UNION ALL SELECT 'support_tickets', CAST(ticket_id AS VARCHAR), 'r', -1, _cdc_ts FROM support_tickets WHERE _cdc_op IS DISTINCT FROM 'd'
UNION ALL SELECT 'network_quality', CAST(nq_id AS VARCHAR), 'r', -1, _cdc_ts FROM network_quality WHERE _cdc_op IS DISTINCT FROM 'd'
