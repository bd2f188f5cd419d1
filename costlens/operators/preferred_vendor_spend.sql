WITH inv AS (SELECT DISTINCT * FROM invoices),
g AS (
  SELECT v.vendor_id, v.vendor_name,
         CASE WHEN v.preferred = 1 THEN 'Preferred' ELSE 'Non-preferred' END AS preferred_label,
         count(*) AS invoice_count, CAST(sum(i.amount_gross) AS DECIMAL(38,2)) AS total_spend
  FROM inv i JOIN vendor_accounts v ON i.vendor_id = v.vendor_id
  GROUP BY v.vendor_id, v.vendor_name, v.preferred)
SELECT * FROM g ORDER BY total_spend DESC NULLS LAST, vendor_id LIMIT 20
