WITH latest AS (
  SELECT license_id, log_id, snapshot_date, seats_active, seats_purchased, utilization_pct
  FROM (SELECT *, row_number() OVER (PARTITION BY license_id
                                     ORDER BY snapshot_date DESC NULLS LAST, log_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM license_usage_log))
  WHERE rn = 1),
under AS (
  SELECT u.license_id, l.annual_cost, u.utilization_pct
  FROM latest u
  JOIN software_licenses l ON u.license_id = l.license_id
  JOIN vendor_accounts v ON l.vendor_id = v.vendor_id
  WHERE l.is_active = 1 AND u.utilization_pct < 50),
gaps AS (
  SELECT a.asset_id, a.asset_tag, a.category, a.model, a.current_book_value, e.employee_id,
         e.first_name || ' ' || e.last_name AS employee_name, e.email, c.department_name, c.budget_owner,
         a.cost_center_id
  FROM hardware_assets a
  JOIN employees e ON a.assigned_to_employee = e.employee_id
  JOIN cost_centers c ON a.cost_center_id = c.cost_center_id
  WHERE a.is_active = 1 AND e.is_active = 0),
savings AS (
  SELECT 'SOFTWARE' AS source, count(*) AS item_count,
         CAST((sign(CAST((sum(annual_cost * (100 - utilization_pct)))*10000 AS HUGEINT))*sign(10000)*((2*abs(CAST((sum(annual_cost * (100 - utilization_pct)))*10000 AS HUGEINT))*1 + abs(10000)) // (2*abs(10000)))) AS DECIMAL(38,0)) * 0.01 AS saving
  FROM under
  UNION ALL
  SELECT 'HARDWARE' AS source, count(DISTINCT asset_id) AS item_count,
         CAST(sum(current_book_value) AS DECIMAL(38,2)) AS saving
  FROM gaps),
shelf AS (
  SELECT l.license_id, l.cost_center_id,
         CASE WHEN l.license_type = 'Per-Seat' THEN (l.seats_purchased - l.seats_used) * l.unit_price_monthly
              ELSE 0 END AS monthly_waste
  FROM software_licenses l JOIN vendor_accounts v ON l.vendor_id = v.vendor_id
  WHERE l.is_active = 1 AND l.seats_purchased > l.seats_used),
inv AS (SELECT DISTINCT * FROM invoices),
w AS (
  SELECT count(*) FILTER (WHERE warranty_expiry < DATE '2025-12-31') AS out_of_warranty,
         count(*) FILTER (WHERE warranty_expiry BETWEEN DATE '2025-12-31' AND DATE '2025-12-31' + 90) AS expiring_soon
  FROM hardware_assets WHERE is_active = 1),
y AS (SELECT coalesce(sum(amount_gross), 0) AS ys FROM inv
      WHERE invoice_date >= DATE '2025-01-01' AND invoice_date < DATE '2026-01-01'),
b AS (SELECT sum(annual_budget) AS tb FROM cost_centers),
r AS (SELECT coalesce(sum(CASE WHEN a.end_of_life_date BETWEEN DATE '2025-12-31' AND DATE '2026-12-31' THEN a.purchase_price ELSE 0 END), 0) AS rc
      FROM hardware_assets a JOIN cost_centers c ON a.cost_center_id = c.cost_center_id WHERE a.is_active = 1)
SELECT (SELECT CAST(sum(amount_gross) AS DECIMAL(38,2)) FROM inv) AS total_spend,
       (SELECT CASE WHEN tb <> 0 THEN CAST(CAST(ys AS DECIMAL(38,2)) AS DOUBLE) / CAST(tb AS DOUBLE) ELSE 0.0 END FROM y CROSS JOIN b) AS budget_utilization,
       (SELECT saving FROM savings WHERE source = 'SOFTWARE') AS license_savings,
       (SELECT CAST(sum(monthly_waste) AS DECIMAL(38,2)) FROM shelf) AS monthly_waste,
       (SELECT saving FROM savings WHERE source = 'HARDWARE') AS hardware_recovery,
       (SELECT CAST(rc AS DECIMAL(38,2)) FROM r) AS refresh_cost,
       (SELECT out_of_warranty FROM w) AS out_of_warranty,
       (SELECT expiring_soon FROM w) AS expiring_soon,
       (SELECT count(*) FROM contracts WHERE status = 'Active') AS active_contracts
