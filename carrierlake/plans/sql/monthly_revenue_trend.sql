SELECT CAST(DATE '1970-01-01' + CAST(billing_month AS INTEGER) AS DATE) AS billing_month,
       CAST(round(sum(total_amount), 2) AS DECIMAL(18,2)) AS revenue,
       count(*) AS invoices
FROM billing_records
WHERE _cdc_op IS DISTINCT FROM 'd'
GROUP BY 1
ORDER BY 1
