WITH inv AS (SELECT DISTINCT * FROM invoices)
SELECT i.invoice_id, i.invoice_date, i.vendor_id, v.vendor_name, c.department_name, i.amount_gross, i.status
FROM inv i
LEFT JOIN vendor_accounts v ON i.vendor_id = v.vendor_id
LEFT JOIN cost_centers c ON i.cost_center_id = c.cost_center_id
WHERE i.contract_id IS NULL
