SELECT customer_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       lower(trim(email)) AS email,
       phone_number, gender, age, state, city, zip_code,
       CAST(DATE '1970-01-01' + CAST(signup_date AS INTEGER) AS DATE) AS signup_date,
       CAST(DATE '1970-01-01' + CAST(churn_date AS INTEGER) AS DATE) AS churn_date,
       is_churned = 1 AS is_churned,
       churn_reason,
       make_timestamp(created_at * 1000) AS created_at,
       make_timestamp(updated_at * 1000) AS updated_at,
       _cdc_op AS cdc_op,
       make_timestamp(_cdc_ts * 1000) AS cdc_event_at,
       _loaded_at
FROM customers
WHERE _cdc_op IS DISTINCT FROM 'd'
