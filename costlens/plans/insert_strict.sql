WITH k AS (SELECT batch_id, invoice_id, count(*) AS n FROM invoice_feed GROUP BY batch_id, invoice_id)
SELECT batch_id, sum(n) AS batch_rows,
       count(*) FILTER (WHERE n >= 2 OR invoice_id IN (SELECT invoice_id FROM invoices)) AS conflicting_keys,
       count(*) FILTER (WHERE n >= 2 OR invoice_id IN (SELECT invoice_id FROM invoices)) = 0 AS accepted
FROM k GROUP BY batch_id
