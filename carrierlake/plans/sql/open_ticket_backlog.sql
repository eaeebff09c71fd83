SELECT category, priority, count(*) AS open_tickets, count(DISTINCT customer_id) AS customers,
       CAST(CAST(sign(sum(DATE '2024-12-31' - ticket_date)) * ((2 * abs(sum(DATE '2024-12-31' - ticket_date)) * 100 + count(*)) // (2 * count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_age_days,
       min(ticket_date) AS oldest_ticket_date
FROM stg_support_tickets
WHERE is_open
GROUP BY category, priority
