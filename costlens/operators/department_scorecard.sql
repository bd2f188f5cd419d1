WITH inv AS (SELECT DISTINCT * FROM invoices),
spend AS (
  SELECT cost_center_id, sum(amount_gross) AS s FROM inv
  WHERE status IN ('Paid', 'Pending') AND invoice_date >= DATE '2025-01-01' AND invoice_date < DATE '2026-01-01'
  GROUP BY cost_center_id),
bva AS (
  SELECT c.cost_center_id, c.department_name, c.annual_budget, coalesce(s.s, 0) AS a
  FROM cost_centers c LEFT JOIN spend s ON c.cost_center_id = s.cost_center_id
  WHERE c.is_active = 1),
bva_out AS (
  SELECT cost_center_id, department_name, annual_budget, CAST(a AS DECIMAL(38,2)) AS actual_spend,
         CAST(annual_budget - a AS DECIMAL(38,2)) AS remaining_budget, CASE WHEN (annual_budget) <> 0 THEN CAST((sign(CAST((a)*100 AS HUGEINT))*sign(CAST((annual_budget)*100 AS HUGEINT))*((2*abs(CAST((a)*100 AS HUGEINT))*10000 + abs(CAST((annual_budget)*100 AS HUGEINT))) // (2*abs(CAST((annual_budget)*100 AS HUGEINT))))) AS DECIMAL(38,0)) * 0.01 END AS pct_used
  FROM bva),
g AS (
  SELECT cost_center_id, sum(amount_gross) AS total, CAST(count(amount_gross) AS HUGEINT) AS n,
         CAST(count(DISTINCT month(invoice_date)) AS HUGEINT) AS m
  FROM inv
  WHERE category = 'Cloud Services' AND invoice_date >= DATE '2025-01-01' AND invoice_date < DATE '2026-01-01'
  GROUP BY cost_center_id),
fc AS (SELECT g.cost_center_id, c.department_name, c.annual_budget,
       CAST(g.total AS DECIMAL(38,2)) AS ytd_cloud_spend,
       CASE WHEN g.n > 0 THEN CAST((sign(CAST(g.total * 100 AS HUGEINT))*sign(g.n)*((2*abs(CAST(g.total * 100 AS HUGEINT))*1 + abs(g.n)) // (2*abs(g.n)))) AS DECIMAL(38,0)) * 0.01 END AS burn_rate,
       CAST(g.m AS BIGINT) AS active_months,
       CASE WHEN g.n > 0 THEN CAST((sign((CAST(g.total * 100 AS HUGEINT) * (g.n + 12 - g.m)))*sign(g.n)*((2*abs((CAST(g.total * 100 AS HUGEINT) * (g.n + 12 - g.m)))*1 + abs(g.n)) // (2*abs(g.n)))) AS DECIMAL(38,0)) * 0.01 END
         AS forecast_year_end,
       CASE WHEN g.n > 0 AND CAST(g.total * 100 AS HUGEINT) * (g.n + 12 - g.m) > CAST(c.annual_budget * 100 AS HUGEINT) * g.n
            THEN 'OVERSPEND' ELSE 'IN_BUDGET' END AS forecast_status
FROM g JOIN cost_centers c ON g.cost_center_id = c.cost_center_id
WHERE c.is_active = 1),
shelf AS (
  SELECT l.license_id, l.cost_center_id,
         CASE WHEN l.license_type = 'Per-Seat' THEN (l.seats_purchased - l.seats_used) * l.unit_price_monthly
              ELSE 0 END AS monthly_waste
  FROM software_licenses l JOIN vendor_accounts v ON l.vendor_id = v.vendor_id
  WHERE l.is_active = 1 AND l.seats_purchased > l.seats_used),
gaps AS (
  SELECT a.asset_id, a.asset_tag, a.category, a.model, a.current_book_value, e.employee_id,
         e.first_name || ' ' || e.last_name AS employee_name, e.email, c.department_name, c.budget_owner,
         a.cost_center_id
  FROM hardware_assets a
  JOIN employees e ON a.assigned_to_employee = e.employee_id
  JOIN cost_centers c ON a.cost_center_id = c.cost_center_id
  WHERE a.is_active = 1 AND e.is_active = 0),
lic AS (SELECT cost_center_id, sum(annual_cost) AS s FROM software_licenses WHERE is_active = 1 GROUP BY cost_center_id),
waste AS (SELECT cost_center_id, sum(monthly_waste) AS s FROM shelf GROUP BY cost_center_id),
book AS (SELECT cost_center_id, sum(current_book_value) AS s FROM hardware_assets WHERE is_active = 1 GROUP BY cost_center_id),
leav AS (SELECT cost_center_id, count(*) AS n FROM gaps GROUP BY cost_center_id)
SELECT b.cost_center_id, b.department_name, b.annual_budget, b.actual_spend, b.pct_used,
       fc.forecast_year_end, fc.forecast_status,
       CAST(coalesce(lic.s, 0) AS DECIMAL(38,2)) AS license_annual_cost,
       CAST(coalesce(waste.s, 0) AS DECIMAL(38,2)) AS monthly_waste,
       CAST(coalesce(book.s, 0) AS DECIMAL(38,2)) AS asset_book_value,
       CAST(coalesce(leav.n, 0) AS BIGINT) AS leaver_assets
FROM bva_out b
LEFT JOIN fc ON b.cost_center_id = fc.cost_center_id
LEFT JOIN lic ON b.cost_center_id = lic.cost_center_id
LEFT JOIN waste ON b.cost_center_id = waste.cost_center_id
LEFT JOIN book ON b.cost_center_id = book.cost_center_id
LEFT JOIN leav ON b.cost_center_id = leav.cost_center_id
