SELECT customer_id,
       count(*) AS total_tickets,
       count(*) FILTER (WHERE is_open) AS open_tickets,
       count(*) FILTER (WHERE priority = 'Critical') AS critical_tickets,
       count(*) FILTER (WHERE priority = 'High') AS high_tickets,
       CASE WHEN count(resolution_days) = 0 THEN NULL ELSE CAST(CAST(sign(sum(resolution_days)) * ((2 * abs(sum(resolution_days)) * 100 + count(resolution_days)) // (2 * count(resolution_days))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_resolution_days,
       CASE WHEN count(satisfaction_score) = 0 THEN NULL ELSE CAST(CAST(sign(sum(satisfaction_score)) * ((2 * abs(sum(satisfaction_score)) * 100 + count(satisfaction_score)) // (2 * count(satisfaction_score))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_satisfaction,
       count(*) FILTER (WHERE ticket_date BETWEEN DATE '2024-12-31' - INTERVAL 90 DAY AND DATE '2024-12-31') AS tickets_last_90d,
       max(ticket_date) AS last_ticket_date,
       sum(CASE priority WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 ELSE 0 END) AS support_priority_score
FROM stg_support_tickets
GROUP BY customer_id
