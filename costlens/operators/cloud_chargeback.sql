WITH rates AS (
  SELECT lower(trim(currency)) AS code, rate_date, arg_max(rate_to_pln, rate_id) AS rate
  FROM exchange_rates GROUP BY ALL),
inv AS (SELECT DISTINCT * FROM invoices),
pln AS (
  SELECT i.*,
         CASE WHEN lower(trim(i.currency)) = 'pln' THEN 1 ELSE r.rate END AS rate_to_pln,
         CAST(round(i.amount_gross * CASE WHEN lower(trim(i.currency)) = 'pln' THEN 1 ELSE r.rate END, 2) AS DECIMAL(38,2)) AS gross_pln
  FROM inv i ASOF LEFT JOIN rates r ON lower(trim(i.currency)) = r.code AND i.invoice_date >= r.rate_date),
cloud AS (
  SELECT date_trunc('month', invoice_date)::DATE AS month, c.cost_center_id, gross_pln
  FROM pln p LEFT JOIN cost_centers c ON c.cost_center_id = p.cost_center_id AND c.is_active = 1
  WHERE p.category = 'Cloud Services' AND gross_pln IS NOT NULL AND invoice_date IS NOT NULL),
direct AS (
  SELECT month, cost_center_id, sum(gross_pln) AS direct_pln FROM cloud
  WHERE cost_center_id IS NOT NULL GROUP BY ALL),
shared AS (SELECT month, sum(gross_pln) AS pln FROM cloud WHERE cost_center_id IS NULL GROUP BY month),
base AS (SELECT month, sum(direct_pln) AS pln FROM direct WHERE direct_pln > 0 GROUP BY month),
parts AS (
  SELECT d.month, cost_center_id, direct_pln,
         CASE WHEN direct_pln > 0 THEN coalesce(s.pln::DOUBLE * direct_pln::DOUBLE / b.pln::DOUBLE, 0) ELSE 0 END AS shared_pln
  FROM direct d LEFT JOIN shared s ON s.month = d.month LEFT JOIN base b ON b.month = d.month
  UNION ALL
  SELECT month, NULL, 0, pln::DOUBLE FROM shared WHERE month NOT IN (SELECT month FROM base))
SELECT month, cost_center_id, direct_pln, shared_pln, direct_pln::DOUBLE + shared_pln AS total_pln FROM parts
