SELECT plan_id, plan_name, plan_type,
       CAST(monthly_fee AS DECIMAL(10,2)) AS monthly_fee,
       CAST(data_limit_gb AS DECIMAL(10,2)) AS data_limit_gb,
       call_minutes, sms_limit,
       international = 1 AS is_international,
       make_timestamp(created_at * 1000) AS created_at,
       _cdc_op AS cdc_op,
       make_timestamp(_cdc_ts * 1000) AS cdc_event_at,
       _loaded_at
FROM subscription_plans
WHERE _cdc_op IS DISTINCT FROM 'd'
