SELECT invoice_id, batch_id, min(invoice_date) AS invoice_date, received_at,
       max(CAST(CAST(received_at AS DATE) - invoice_date AS INTEGER)) AS lag_days
FROM invoice_feed
WHERE invoice_date IS NOT NULL AND CAST(received_at AS DATE) - invoice_date > 30
GROUP BY invoice_id, batch_id, received_at
