WITH inv AS (SELECT DISTINCT * FROM invoices)
SELECT i.cost_center_id, c.department_name, count(*) AS invoice_count,
       CAST(sum(i.amount_gross) AS DECIMAL(38,2)) AS total_gross
FROM inv i JOIN cost_centers c ON i.cost_center_id = c.cost_center_id
WHERE i.category = 'Cloud Services'
GROUP BY i.cost_center_id, c.department_name
