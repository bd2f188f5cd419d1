SELECT invoice_id, vendor_id, cost_center_id, contract_id, invoice_number, CAST(invoice_date + INTERVAL 5 YEAR AS DATE) AS invoice_date, CAST(due_date + INTERVAL 5 YEAR AS DATE) AS due_date, CAST(paid_date + INTERVAL 5 YEAR AS DATE) AS paid_date, amount_net, tax_amount, amount_gross, currency, category, is_capex, status, description FROM invoices
