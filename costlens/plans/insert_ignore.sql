WITH e AS (SELECT DISTINCT * FROM invoices),
n AS (
  SELECT invoice_id, vendor_id, cost_center_id, contract_id, invoice_number, invoice_date, due_date, paid_date, amount_net, tax_amount, amount_gross, currency, category, is_capex, status, description FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY received_at, batch_id, vendor_id NULLS FIRST, cost_center_id NULLS FIRST, contract_id NULLS FIRST, invoice_number NULLS FIRST, invoice_date NULLS FIRST, due_date NULLS FIRST, paid_date NULLS FIRST, amount_net NULLS FIRST, tax_amount NULLS FIRST, amount_gross NULLS FIRST, currency NULLS FIRST, category NULLS FIRST, is_capex NULLS FIRST, status NULLS FIRST, description NULLS FIRST) AS rn
    FROM invoice_feed WHERE invoice_id NOT IN (SELECT invoice_id FROM e))
  WHERE rn = 1)
SELECT invoice_id, vendor_id, cost_center_id, contract_id, invoice_number, invoice_date, due_date, paid_date, amount_net, tax_amount, amount_gross, currency, category, is_capex, status, description FROM e
UNION ALL
SELECT invoice_id, vendor_id, cost_center_id, contract_id, invoice_number, invoice_date, due_date, paid_date, amount_net, tax_amount, amount_gross, currency, category, is_capex, status, description FROM n
