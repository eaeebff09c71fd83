WITH j AS (
  SELECT e.*,
         coalesce(s.total_tickets, 0) AS total_tickets_f,
         coalesce(s.open_tickets, 0) AS open_tickets_f,
         coalesce(s.critical_tickets, 0) AS critical_tickets_f,
         coalesce(s.high_tickets, 0) AS high_tickets_f,
         coalesce(s.avg_resolution_days, 0) AS avg_resolution_days_f,
         s.avg_satisfaction AS sat_raw,
         coalesce(s.tickets_last_90d, 0) AS t90,
         coalesce(s.support_priority_score, 0) AS priority_f,
         s.last_ticket_date,
         coalesce(n.avg_signal_strength, -70) AS sig,
         coalesce(n.avg_data_speed_mbps, 50) AS speed,
         coalesce(n.total_outage_minutes, 0) AS outage,
         coalesce(n.total_dropped_calls, 0) AS dropped,
         coalesce(n.poor_quality_pct, 0) AS poor_pct,
         coalesce(n.poor_quality_readings, 0) AS poor_n
  FROM int_customers_enriched e
  LEFT JOIN int_customer_support_summary s ON s.customer_id = e.customer_id
  LEFT JOIN int_customer_network_summary n ON n.customer_id = e.customer_id
)
SELECT customer_id, full_name, email, gender, age,
       CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       state, city, signup_date, churn_date, is_churned, churn_reason, tenure_days,
       CAST(CAST(sign(tenure_days) * ((2 * 10 * abs(tenure_days) + 30) // 60) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) AS tenure_months,
       plan_id, plan_name, plan_type, monthly_fee, data_limit_gb, is_international, contract_length, auto_renew,
       total_tickets_f AS total_tickets, open_tickets_f AS open_tickets, critical_tickets_f AS critical_tickets,
       high_tickets_f AS high_tickets,
       CAST(avg_resolution_days_f AS DECIMAL(10,2)) AS avg_resolution_days,
       CAST(coalesce(sat_raw, 0) AS DECIMAL(10,2)) AS avg_satisfaction,
       t90 AS tickets_last_90d, priority_f AS support_priority_score, last_ticket_date,
       CAST(sig AS DECIMAL(8,2)) AS avg_signal_strength, CAST(speed AS DECIMAL(10,2)) AS avg_data_speed_mbps,
       outage AS total_outage_minutes, dropped AS total_dropped_calls,
       CAST(poor_pct AS DECIMAL(7,2)) AS poor_network_pct, poor_n AS poor_network_months,
       CAST(round(greatest(0, least(100,
           least(25, 5 * t90)
         + least(25, CAST(poor_pct AS DECIMAL(10,2)) * 0.5)
         + CASE WHEN coalesce(sat_raw, 5) < 3 THEN 10 * (3 - coalesce(sat_raw, 5)) ELSE 0 END
         + CASE WHEN tenure_days < 90 THEN 15 WHEN tenure_days < 180 THEN 8 ELSE 0 END
         + CASE WHEN plan_type = 'Prepaid' THEN 5 ELSE 0 END
       )), 0) AS INTEGER) AS churn_risk_score,
       updated_at, _loaded_at
FROM j
