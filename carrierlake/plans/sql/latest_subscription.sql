SELECT customer_id, subscription_id, plan_id, start_date, contract_length, auto_renew
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, subscription_id DESC) AS rn
  FROM stg_customer_subscriptions
  WHERE is_active
) WHERE rn = 1
