WITH rates AS (
  SELECT lower(trim(currency)) AS code, rate_date, arg_max(rate_to_pln, rate_id) AS rate
  FROM exchange_rates GROUP BY ALL),
inv AS (SELECT DISTINCT * FROM invoices),
pln AS (
  SELECT i.*,
         CASE WHEN lower(trim(i.currency)) = 'pln' THEN 1 ELSE r.rate END AS rate_to_pln,
         CAST(round(i.amount_gross * CASE WHEN lower(trim(i.currency)) = 'pln' THEN 1 ELSE r.rate END, 2) AS DECIMAL(38,2)) AS gross_pln
  FROM inv i ASOF LEFT JOIN rates r ON lower(trim(i.currency)) = r.code AND i.invoice_date >= r.rate_date),
named AS (SELECT vendor_id, nullif(lower(regexp_replace(trim(vendor_name), '\s+', ' ', 'g')), '') AS name FROM vendor_accounts),
mapping AS (
  SELECT vendor_id, CASE WHEN name IS NULL THEN vendor_id ELSE min(vendor_id) OVER (PARTITION BY name) END AS supplier_id
  FROM named)
SELECT supplier_id, count(*) AS account_count,
       coalesce(sum((SELECT count(*) FROM contracts c WHERE c.vendor_id = m.vendor_id)), 0) AS contract_count,
       coalesce(sum((SELECT count(*) FROM software_licenses l WHERE l.vendor_id = m.vendor_id)), 0) AS license_count,
       coalesce(sum((SELECT count(*) FROM pln p WHERE p.vendor_id = m.vendor_id)), 0) AS invoice_count,
       coalesce(sum((SELECT sum(gross_pln) FROM pln p WHERE p.vendor_id = m.vendor_id)), 0) AS spend_pln
FROM mapping m GROUP BY supplier_id
