SELECT bill_id, customer_id,
       CAST(DATE '1970-01-01' + CAST(billing_month AS INTEGER) AS DATE) AS billing_month,
       CAST(base_charge AS DECIMAL(10,2)) AS base_charge,
       CAST(overage_charge AS DECIMAL(10,2)) AS overage_charge,
       CAST(discount_amount AS DECIMAL(10,2)) AS discount_amount,
       CAST(total_amount AS DECIMAL(10,2)) AS total_amount,
       payment_status,
       CAST(DATE '1970-01-01' + CAST(payment_date AS INTEGER) AS DATE) AS payment_date,
       coalesce(payment_status = 'Overdue', false) AS is_overdue,
       make_timestamp(created_at * 1000) AS created_at,
       _cdc_op AS cdc_op,
       make_timestamp(_cdc_ts * 1000) AS cdc_event_at,
       _loaded_at
FROM billing_records
WHERE _cdc_op IS DISTINCT FROM 'd'
