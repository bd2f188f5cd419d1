WITH e AS (SELECT DISTINCT * FROM invoices),
f AS (
  SELECT invoice_id, vendor_id, cost_center_id, contract_id, invoice_number, invoice_date, due_date, paid_date, amount_net, tax_amount, amount_gross, currency, category, is_capex, status, description FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC, batch_id DESC, vendor_id DESC NULLS LAST, cost_center_id DESC NULLS LAST, contract_id DESC NULLS LAST, invoice_number DESC NULLS LAST, invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, paid_date DESC NULLS LAST, amount_net DESC NULLS LAST, tax_amount DESC NULLS LAST, amount_gross DESC NULLS LAST, currency DESC NULLS LAST, category DESC NULLS LAST, is_capex DESC NULLS LAST, status DESC NULLS LAST, description DESC NULLS LAST) AS rn
    FROM invoice_feed)
  WHERE rn = 1)
SELECT invoice_id, vendor_id, cost_center_id, contract_id, invoice_number, invoice_date, due_date, paid_date, amount_net, tax_amount, amount_gross, currency, category, is_capex, status, description FROM f
UNION ALL
SELECT invoice_id, vendor_id, cost_center_id, contract_id, invoice_number, invoice_date, due_date, paid_date, amount_net, tax_amount, amount_gross, currency, category, is_capex, status, description FROM e WHERE invoice_id NOT IN (SELECT invoice_id FROM f)
