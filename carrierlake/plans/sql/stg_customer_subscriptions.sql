SELECT subscription_id, customer_id, plan_id,
       CAST(DATE '1970-01-01' + CAST(start_date AS INTEGER) AS DATE) AS start_date,
       CAST(DATE '1970-01-01' + CAST(end_date AS INTEGER) AS DATE) AS end_date,
       is_active = 1 AS is_active,
       contract_length,
       auto_renew = 1 AS auto_renew,
       make_timestamp(created_at * 1000) AS created_at,
       _cdc_op AS cdc_op,
       make_timestamp(_cdc_ts * 1000) AS cdc_event_at,
       _loaded_at
FROM customer_subscriptions
WHERE _cdc_op IS DISTINCT FROM 'd'
