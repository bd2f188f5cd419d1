WITH rates AS (
  SELECT lower(trim(currency)) AS code, rate_date, arg_max(rate_to_pln, rate_id) AS rate
  FROM exchange_rates GROUP BY ALL),
inv AS (SELECT DISTINCT * FROM invoices),
pln AS (
  SELECT i.*,
         CASE WHEN lower(trim(i.currency)) = 'pln' THEN 1 ELSE r.rate END AS rate_to_pln,
         CAST(round(i.amount_gross * CASE WHEN lower(trim(i.currency)) = 'pln' THEN 1 ELSE r.rate END, 2) AS DECIMAL(38,2)) AS gross_pln
  FROM inv i ASOF LEFT JOIN rates r ON lower(trim(i.currency)) = r.code AND i.invoice_date >= r.rate_date)
SELECT invoice_id, invoice_date, vendor_id, cost_center_id, category, currency, amount_gross, rate_to_pln, gross_pln
FROM pln
