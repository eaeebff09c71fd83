SELECT usage_id, customer_id,
       CAST(DATE '1970-01-01' + CAST(billing_month AS INTEGER) AS DATE) AS billing_month,
       CAST(data_used_gb AS DECIMAL(10,2)) AS data_used_gb,
       call_minutes_used, sms_sent, intl_calls_min, roaming_days,
       make_timestamp(created_at * 1000) AS created_at,
       _cdc_op AS cdc_op,
       make_timestamp(_cdc_ts * 1000) AS cdc_event_at,
       _loaded_at
FROM usage_records
WHERE _cdc_op IS DISTINCT FROM 'd'
