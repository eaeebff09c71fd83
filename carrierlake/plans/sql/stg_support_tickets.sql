SELECT ticket_id, customer_id,
       CAST(DATE '1970-01-01' + CAST(ticket_date AS INTEGER) AS DATE) AS ticket_date,
       category, priority, status, resolution_days, satisfaction_score,
       coalesce(status IN ('Open', 'In Progress'), false) AS is_open,
       make_timestamp(created_at * 1000) AS created_at,
       _cdc_op AS cdc_op,
       make_timestamp(_cdc_ts * 1000) AS cdc_event_at,
       _loaded_at
FROM support_tickets
WHERE _cdc_op IS DISTINCT FROM 'd'
