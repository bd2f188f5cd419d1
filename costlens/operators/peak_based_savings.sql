WITH peak AS (
  SELECT license_id, max(utilization_pct) AS peak FROM license_usage_log GROUP BY license_id),
q AS (
  SELECT l.annual_cost, p.peak, coalesce(p.peak, 0) AS u
  FROM software_licenses l LEFT JOIN peak p ON l.license_id = p.license_id
  WHERE l.is_active = 1 AND coalesce(p.peak, 0) < 50)
SELECT count(*) AS qualifying_licenses,
       CAST((sign(CAST((coalesce(sum(annual_cost * (100 - u)), 0))*10000 AS HUGEINT))*sign(10000)*((2*abs(CAST((coalesce(sum(annual_cost * (100 - u)), 0))*10000 AS HUGEINT))*1 + abs(10000)) // (2*abs(10000)))) AS DECIMAL(38,0)) * 0.01 AS total_saving,
       count(*) FILTER (WHERE peak IS NULL) AS no_snapshot_licenses,
       CAST((sign(CAST((coalesce(sum(annual_cost * (100 - u)) FILTER (WHERE peak IS NULL), 0))*10000 AS HUGEINT))*sign(10000)*((2*abs(CAST((coalesce(sum(annual_cost * (100 - u)) FILTER (WHERE peak IS NULL), 0))*10000 AS HUGEINT))*1 + abs(10000)) // (2*abs(10000)))) AS DECIMAL(38,0)) * 0.01 AS no_snapshot_saving
FROM q
