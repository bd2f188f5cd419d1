WITH inv AS (SELECT DISTINCT * FROM invoices),
m AS (
  SELECT cost_center_id, (year(invoice_date) - 2000) * 12 + month(invoice_date) - 1 AS t, sum(amount_gross) AS y
  FROM inv
  WHERE category = 'Cloud Services' AND cost_center_id IS NOT NULL AND invoice_date < DATE '2026-01-01'
  GROUP BY 1, 2),
f AS (
  SELECT cost_center_id, regr_slope(CAST(y AS DOUBLE), t) AS b, avg(t) AS mt, avg(CAST(y AS DOUBLE)) AS my
  FROM m WHERE y IS NOT NULL GROUP BY cost_center_id HAVING count(*) >= 3)
SELECT f.cost_center_id, CAST(DATE '2026-01-01' + to_months(k) AS DATE) AS month_start,
       f.my + f.b * ((312 + k) - f.mt) AS predicted_gross
FROM f CROSS JOIN range(12) r(k)
