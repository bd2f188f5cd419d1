WITH deliveries AS (
    SELECT DISTINCT vendor_id, received_at FROM invoice_feed WHERE vendor_id IS NOT NULL AND received_at IS NOT NULL
), silences AS (
    SELECT vendor_id, received_at AS last_received_at, received_at + INTERVAL 720 HOURS AS alert_at,
           coalesce(lead(received_at) OVER (PARTITION BY vendor_id ORDER BY received_at), TIMESTAMPTZ '9999-01-01') AS next
    FROM deliveries
)
SELECT vendor_id, last_received_at, alert_at FROM silences
WHERE next > alert_at AND alert_at < (SELECT max(received_at) FROM invoice_feed)
