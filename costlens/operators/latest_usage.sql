WITH latest AS (
  SELECT license_id, log_id, snapshot_date, seats_active, seats_purchased, utilization_pct
  FROM (SELECT *, row_number() OVER (PARTITION BY license_id
                                     ORDER BY snapshot_date DESC NULLS LAST, log_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM license_usage_log))
  WHERE rn = 1)
SELECT * FROM latest
