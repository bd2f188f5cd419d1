WITH latest AS (SELECT license_id, max(snapshot_date) AS day FROM license_usage_log GROUP BY license_id),
held AS (
  SELECT l.license_id, l.product_name, l.license_type, l.unit_price_monthly,
         coalesce(e.is_active = 0, false) AS leaver,
         day IS NOT NULL AND coalesce(day - greatest(a.assigned_date, a.last_active_date) > 30, true) AS idle
  FROM license_assignments a
  JOIN software_licenses l ON l.license_id = a.license_id AND l.is_active = 1
  LEFT JOIN employees e ON e.employee_id = a.employee_id
  LEFT JOIN latest u ON u.license_id = a.license_id
  WHERE a.released_date IS NULL)
SELECT license_id, product_name,
       count(*) FILTER (leaver) AS leaver_seats, count(*) FILTER (NOT leaver) AS idle_seats, count(*) AS reclaim_seats,
       CASE WHEN license_type = 'Per-Seat' THEN count(*) * unit_price_monthly ELSE 0 END AS monthly_saving
FROM held WHERE leaver OR idle
GROUP BY license_id, product_name, license_type, unit_price_monthly
