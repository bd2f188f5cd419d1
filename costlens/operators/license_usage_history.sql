WITH d AS (
  SELECT license_id, snapshot_date, seats_active
  FROM (SELECT *, row_number() OVER (PARTITION BY license_id, snapshot_date ORDER BY log_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM license_usage_log WHERE snapshot_date IS NOT NULL))
  WHERE rn = 1)
SELECT license_id, snapshot_date, seats_active,
       lag(seats_active) OVER w AS previous_seats_active,
       CAST(seats_active - lag(seats_active) OVER w AS INTEGER) AS seats_change
FROM d WINDOW w AS (PARTITION BY license_id ORDER BY snapshot_date)
