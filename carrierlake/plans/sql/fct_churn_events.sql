SELECT d.customer_id, d.churn_date, d.churn_reason, d.full_name, d.gender, d.age, d.age_band, d.state,
       d.plan_name, d.plan_type, d.monthly_fee, d.tenure_days, d.tenure_months, d.contract_length,
       d.auto_renew, d.is_international,
       CAST(coalesce(r.lifetime_revenue, 0) AS DECIMAL(18,2)) AS lifetime_revenue,
       CAST(coalesce(r.avg_monthly_revenue, 0) AS DECIMAL(12,2)) AS avg_monthly_revenue,
       coalesce(r.active_months, 0) AS active_months,
       coalesce(r.overdue_months, 0) AS overdue_months,
       CAST(coalesce(r.avg_monthly_data_gb, 0) AS DECIMAL(12,2)) AS avg_monthly_data_gb,
       CAST(coalesce(r.avg_monthly_minutes, 0) AS DECIMAL(12,2)) AS avg_monthly_minutes,
       CAST(coalesce(r.annual_revenue_estimate, 0) AS DECIMAL(14,2)) AS estimated_annual_revenue_lost,
       d.total_tickets, d.critical_tickets, d.avg_satisfaction, d.tickets_last_90d, d.support_priority_score,
       d.avg_signal_strength, d.avg_data_speed_mbps, d.poor_network_pct, d.total_outage_minutes,
       d.churn_risk_score,
       CASE WHEN lower(d.churn_reason) LIKE '%price%' OR lower(d.churn_reason) LIKE '%competitor%' THEN 'Price / Competitor'
            WHEN lower(d.churn_reason) LIKE '%network%' OR lower(d.churn_reason) LIKE '%quality%' THEN 'Network Quality'
            WHEN lower(d.churn_reason) LIKE '%service%' OR lower(d.churn_reason) LIKE '%support%' THEN 'Customer Service'
            WHEN lower(d.churn_reason) LIKE '%relocation%' OR lower(d.churn_reason) LIKE '%move%' THEN 'Relocation'
            WHEN lower(d.churn_reason) LIKE '%financial%' OR lower(d.churn_reason) LIKE '%billing%' THEN 'Financial'
            ELSE 'Other' END AS churn_category,
       d._loaded_at
FROM dim_customers d
LEFT JOIN lifetime_revenue_full r ON r.customer_id = d.customer_id
WHERE d.is_churned
