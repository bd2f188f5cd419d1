WITH inv AS (SELECT DISTINCT * FROM invoices)
SELECT category, count(*) AS invoice_count, CAST(sum(amount_gross) AS DECIMAL(38,2)) AS total_gross
FROM inv GROUP BY category
