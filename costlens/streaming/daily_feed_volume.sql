WITH d AS (SELECT CAST(received_at AS DATE) AS day_start, * FROM invoice_feed),
a AS (SELECT day_start, count(*) AS rows_received, count(DISTINCT invoice_id) AS distinct_invoices FROM d GROUP BY day_start),
g AS (SELECT day_start, CAST(sum(amount_gross) AS DECIMAL(38,2)) AS gross_received FROM (SELECT DISTINCT * FROM d) GROUP BY day_start)
SELECT a.day_start, a.rows_received, a.distinct_invoices, g.gross_received FROM a JOIN g ON a.day_start = g.day_start
