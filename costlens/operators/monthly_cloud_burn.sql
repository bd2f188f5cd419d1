WITH inv AS (SELECT DISTINCT * FROM invoices)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_start, count(*) AS invoice_count,
       CAST(sum(amount_gross) AS DECIMAL(38,2)) AS total_gross
FROM inv WHERE category = 'Cloud Services' GROUP BY 1
