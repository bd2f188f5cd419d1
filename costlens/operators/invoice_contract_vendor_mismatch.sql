SELECT DISTINCT i.invoice_id, i.vendor_id AS invoice_vendor_id, i.contract_id, k.vendor_id AS contract_vendor_id
FROM invoices i JOIN contracts k ON i.contract_id = k.contract_id
WHERE i.vendor_id IS NOT NULL AND k.vendor_id IS NOT NULL AND i.vendor_id <> k.vendor_id
