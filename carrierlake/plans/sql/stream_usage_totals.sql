WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM business_events
), u AS (
  SELECT usage.customer_id AS customer_id, CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS billing_month,
         round(usage.data_used_gb, 2) AS gb, usage.call_minutes_used AS mins, usage.sms_sent AS sms,
         usage.intl_calls_min AS intl, usage.roaming_days AS roam, event_id
  FROM e
  WHERE event_type = 'usage' AND usage IS NOT NULL AND usage.customer_id IS NOT NULL
    AND coalesce(usage.data_used_gb <= 9999.99, true)
)
SELECT customer_id, billing_month,
       CAST(coalesce(sum(gb), 0) AS DECIMAL(14,2)) AS data_used_gb,
       CAST(coalesce(sum(mins), 0) AS BIGINT) AS call_minutes_used,
       CAST(coalesce(sum(sms), 0) AS BIGINT) AS sms_sent,
       CAST(coalesce(sum(intl), 0) AS BIGINT) AS intl_calls_min,
       CAST(coalesce(sum(roam), 0) AS BIGINT) AS roaming_days,
       count(DISTINCT event_id) AS events
FROM u
GROUP BY customer_id, billing_month
