WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM business_events
), plans AS (
  SELECT customer_id, monthly_fee, data_limit_gb, is_international FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.customer_id ORDER BY s.start_date DESC, p.subscription_id DESC) AS rn
    FROM active_customer_plans p
    JOIN customer_subscriptions s ON s.subscription_id = p.subscription_id AND s._cdc_op IS DISTINCT FROM 'd'
  ) WHERE rn = 1
), ev AS (
  SELECT event_id, event_type,
         CASE WHEN event_type = 'usage' THEN usage.customer_id ELSE billing.customer_id END AS customer_id,
         usage.intl_calls_min AS intl
  FROM e
  WHERE (event_type = 'usage' AND usage IS NOT NULL) OR (event_type = 'billing' AND billing IS NOT NULL)
)
SELECT ev.event_id, ev.event_type, ev.customer_id, p.monthly_fee, p.data_limit_gb, p.is_international,
       CAST(CASE WHEN ev.event_type = 'usage' THEN CASE WHEN p.is_international THEN ev.intl ELSE 0 END END AS INTEGER)
         AS intl_calls_min
FROM ev JOIN plans p ON p.customer_id = ev.customer_id
