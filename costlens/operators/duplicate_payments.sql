WITH names AS (
  SELECT vendor_id, nullif(lower(trim(vendor_name)), '') AS name FROM vendor_accounts),
paid AS (
  SELECT DISTINCT i.*, n.name, lower(trim(currency)) AS code, nullif(lower(trim(invoice_number)), '') AS number
  FROM invoices i LEFT JOIN names n ON n.vendor_id = i.vendor_id
  WHERE status = 'Paid' AND amount_gross > 0 AND i.vendor_id IS NOT NULL AND currency IS NOT NULL
    AND invoice_date IS NOT NULL)
SELECT b.invoice_id, any_value(b.vendor_id) AS vendor_id, any_value(b.invoice_date) AS invoice_date,
       any_value(b.currency) AS currency, any_value(b.amount_gross) AS amount_gross,
       arg_min(a.invoice_id, (a.invoice_date, a.invoice_id)) AS original_invoice_id
FROM paid b JOIN paid a
  ON a.amount_gross = b.amount_gross AND a.code = b.code
 AND (a.vendor_id = b.vendor_id OR a.name = b.name)
 AND (a.number = b.number OR b.invoice_date - a.invoice_date <= 20)
 AND (a.invoice_date, a.invoice_id) < (b.invoice_date, b.invoice_id)
GROUP BY b.invoice_id
