WITH inv AS (SELECT DISTINCT * FROM invoices)
SELECT count(*) AS invoice_count, CAST(sum(amount_gross) AS DECIMAL(38,2)) AS shadow_spend
FROM inv WHERE contract_id IS NULL
