WITH latest AS (
  SELECT license_id, snapshot_date, seats_active
  FROM (SELECT *, row_number() OVER (PARTITION BY license_id
                                     ORDER BY snapshot_date DESC NULLS LAST, log_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM license_usage_log))
  WHERE rn = 1),
l AS (
  SELECT s.license_id, s.product_name, s.annual_cost, s.seats_purchased,
         u.snapshot_date AS latest_snapshot, u.seats_active,
         CAST(s.annual_cost * 100 AS HUGEINT) AS c
  FROM software_licenses s LEFT JOIN latest u ON u.license_id = s.license_id
  WHERE s.is_active = 1)
SELECT license_id, product_name, annual_cost, seats_purchased, latest_snapshot, seats_active,
       CASE WHEN seats_purchased > 0 THEN CAST(sign(c) * ((2 * abs(c) + seats_purchased) // (2 * seats_purchased)) AS DECIMAL(38,0)) * 0.01 END AS cost_per_purchased_seat,
       CASE WHEN seats_active > 0 THEN CAST(sign(c) * ((2 * abs(c) + seats_active) // (2 * seats_active)) AS DECIMAL(38,0)) * 0.01 END AS cost_per_active_seat
FROM l
