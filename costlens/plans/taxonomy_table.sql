WITH rates AS (
  SELECT lower(trim(currency)) AS code, rate_date, arg_max(rate_to_pln, rate_id) AS rate
  FROM exchange_rates GROUP BY ALL),
inv AS (SELECT DISTINCT * FROM invoices),
pln AS (
  SELECT i.*,
         CASE WHEN lower(trim(i.currency)) = 'pln' THEN 1 ELSE r.rate END AS rate_to_pln,
         CAST(round(i.amount_gross * CASE WHEN lower(trim(i.currency)) = 'pln' THEN 1 ELSE r.rate END, 2) AS DECIMAL(38,2)) AS gross_pln
  FROM inv i ASOF LEFT JOIN rates r ON lower(trim(i.currency)) = r.code AND i.invoice_date >= r.rate_date),
lookup(category, it_tower, it_service, cost_type) AS (VALUES
  ('Cloud Services', 'Infrastructure', 'Public Cloud', 'Run'),
  ('Software License', 'Applications', 'SaaS/Software', 'Run'),
  ('Hardware', 'End User', 'Client Computing', 'Grow'),
  ('Consulting', 'IT Management', 'Professional Services', 'Grow'),
  ('Telecom', 'Infrastructure', 'Network', 'Run'),
  ('Security', 'Security', 'Security Ops', 'Run')),
spent AS (SELECT category, count(*) AS n, sum(gross_pln) AS pln FROM pln GROUP BY category)
SELECT coalesce(l.category, s.category) AS invoice_category, it_tower, it_service, cost_type,
       coalesce(n, 0) AS invoice_count, coalesce(pln, 0) AS total_pln
FROM lookup l FULL JOIN spent s ON s.category = l.category
