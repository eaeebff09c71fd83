SELECT 'customers' AS table_name, count(*) AS all_rows, count(*) FILTER (WHERE _cdc_op IS DISTINCT FROM 'd') AS live_rows FROM customers
UNION ALL SELECT 'customer_subscriptions', count(*), count(*) FILTER (WHERE _cdc_op IS DISTINCT FROM 'd') FROM customer_subscriptions
UNION ALL SELECT 'subscription_plans', count(*), count(*) FILTER (WHERE _cdc_op IS DISTINCT FROM 'd') FROM subscription_plans
UNION ALL SELECT 'usage_records', count(*), count(*) FILTER (WHERE _cdc_op IS DISTINCT FROM 'd') FROM usage_records
UNION ALL SELECT 'billing_records', count(*), count(*) FILTER (WHERE _cdc_op IS DISTINCT FROM 'd') FROM billing_records
UNION ALL SELECT 'support_tickets', count(*), count(*) FILTER (WHERE _cdc_op IS DISTINCT FROM 'd') FROM support_tickets
UNION ALL SELECT 'network_quality', count(*), count(*) FILTER (WHERE _cdc_op IS DISTINCT FROM 'd') FROM network_quality
UNION ALL SELECT 'change_log', (SELECT count(*) FROM change_log),
                 (SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM change_log WHERE value IS NOT NULL))
UNION ALL SELECT 'business_events', (SELECT count(*) FROM business_events),
                 (SELECT count(DISTINCT event_id) FROM business_events)
