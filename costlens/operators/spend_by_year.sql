WITH inv AS (SELECT DISTINCT * FROM invoices)
SELECT CAST(year(invoice_date) AS INTEGER) AS invoice_year, count(*) AS invoice_count,
       CAST(sum(amount_gross) AS DECIMAL(38,2)) AS total_gross
FROM inv GROUP BY 1
