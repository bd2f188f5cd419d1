WITH inv AS (SELECT DISTINCT * FROM invoices),
y AS (SELECT CAST(coalesce(sum(amount_gross), 0) AS DECIMAL(38,2)) AS year_spend FROM inv
      WHERE invoice_date >= DATE '2025-01-01' AND invoice_date < DATE '2026-01-01'),
b AS (SELECT CAST(sum(annual_budget) AS DECIMAL(38,2)) AS total_budget FROM cost_centers)
SELECT year_spend, total_budget,
       CASE WHEN total_budget <> 0 THEN CAST(year_spend AS DOUBLE) / CAST(total_budget AS DOUBLE) ELSE 0.0 END
         AS utilization
FROM y CROSS JOIN b
