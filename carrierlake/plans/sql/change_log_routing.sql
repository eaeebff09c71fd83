WITH rec AS (
  SELECT topic, "partition", "offset", count(*) AS n, bool_or(value IS NULL) AS tombstone
  FROM change_log GROUP BY topic, "partition", "offset"
)
SELECT topic, split_part(topic, '.', -1) AS target_table,
       split_part(topic, '.', -1) IN ('customers', 'subscription_plans', 'customer_subscriptions', 'usage_records',
                                      'billing_records', 'support_tickets', 'network_quality') AS allowed,
       count(*) AS records, count(*) FILTER (WHERE tombstone) AS tombstones, CAST(sum(n - 1) AS BIGINT) AS redeliveries
FROM rec GROUP BY topic
