SELECT nq_id, customer_id,
       CAST(DATE '1970-01-01' + CAST(event_date AS INTEGER) AS DATE) AS event_date,
       CAST(signal_strength AS DECIMAL(6,2)) AS signal_strength,
       dropped_calls,
       CAST(data_speed_mbps AS DECIMAL(10,2)) AS data_speed_mbps,
       outage_minutes,
       coalesce(signal_strength < -85, false) OR coalesce(CAST(data_speed_mbps AS DECIMAL(10,2)) < 10, false)
         OR coalesce(outage_minutes > 20, false) OR coalesce(dropped_calls > 3, false) AS is_poor_quality,
       make_timestamp(created_at * 1000) AS created_at,
       _cdc_op AS cdc_op,
       make_timestamp(_cdc_ts * 1000) AS cdc_event_at,
       _loaded_at
FROM network_quality
WHERE _cdc_op IS DISTINCT FROM 'd'
