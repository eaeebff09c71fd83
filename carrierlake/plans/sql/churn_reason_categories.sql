SELECT churn_reason,
       CASE WHEN lower(churn_reason) LIKE '%price%' OR lower(churn_reason) LIKE '%competitor%' THEN 'Price / Competitor'
            WHEN lower(churn_reason) LIKE '%network%' OR lower(churn_reason) LIKE '%quality%' THEN 'Network Quality'
            WHEN lower(churn_reason) LIKE '%service%' OR lower(churn_reason) LIKE '%support%' THEN 'Customer Service'
            WHEN lower(churn_reason) LIKE '%relocation%' OR lower(churn_reason) LIKE '%move%' THEN 'Relocation'
            WHEN lower(churn_reason) LIKE '%financial%' OR lower(churn_reason) LIKE '%billing%' THEN 'Financial'
            ELSE 'Other' END AS churn_category,
       count(*) AS churned_customers
FROM customers
WHERE _cdc_op IS DISTINCT FROM 'd' AND is_churned = 1
GROUP BY churn_reason
