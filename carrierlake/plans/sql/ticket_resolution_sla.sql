SELECT ticket_month, category, priority, closed_tickets, resolved_in_target,
       CAST(((20000 * resolved_in_target + closed_tickets) // (2 * closed_tickets)) * 0.01 AS DECIMAL(5,2)) AS resolved_in_target_pct
FROM (
  SELECT CAST(date_trunc('month', ticket_date) AS DATE) AS ticket_month, category, priority, count(*) AS closed_tickets,
         count(*) FILTER (WHERE resolution_days <= 7) AS resolved_in_target
  FROM stg_support_tickets
  WHERE status = 'Closed'
  GROUP BY ALL
)
