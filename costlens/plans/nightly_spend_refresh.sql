WITH rates AS (
  SELECT lower(trim(currency)) AS code, rate_date, arg_max(rate_to_pln, rate_id) AS rate
  FROM exchange_rates GROUP BY ALL),
accepted AS (
  SELECT DISTINCT f.* FROM invoice_feed f
  JOIN cost_centers c ON c.cost_center_id = f.cost_center_id AND c.is_active <> 0),
agreed AS (
  SELECT * FROM accepted
  QUALIFY count(*) OVER (PARTITION BY invoice_id, received_at, batch_id) = 1),
newest AS (
  SELECT * FROM agreed
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC NULLS LAST, batch_id DESC NULLS LAST) = 1),
inv AS (
  SELECT cost_center_id, invoice_date, currency, amount_gross FROM newest
  UNION ALL
  SELECT cost_center_id, invoice_date, currency, amount_gross FROM (SELECT DISTINCT * FROM invoices)
  WHERE invoice_id NOT IN (SELECT invoice_id FROM newest)),
pln AS (
  SELECT i.*,
         CASE WHEN lower(trim(i.currency)) = 'pln' THEN 1 ELSE r.rate END AS rate_to_pln,
         CAST(round(i.amount_gross * CASE WHEN lower(trim(i.currency)) = 'pln' THEN 1 ELSE r.rate END, 2) AS DECIMAL(38,2)) AS gross_pln
  FROM inv i ASOF LEFT JOIN rates r ON lower(trim(i.currency)) = r.code AND i.invoice_date >= r.rate_date)
SELECT cost_center_id, date_trunc('month', invoice_date)::DATE AS month, count(*) AS invoice_count,
       coalesce(sum(gross_pln), 0) AS spend_pln,
       count(*) FILTER (amount_gross IS NOT NULL AND gross_pln IS NULL) AS unconverted_count
FROM pln GROUP BY ALL
