WITH v AS (SELECT f.invoice_id, f.batch_id, f.received_at,
       CASE WHEN f.cost_center_id IS NULL OR c.is_active IS NULL THEN 'UNKNOWN_COST_CENTER'
            WHEN c.is_active = 0 THEN 'INACTIVE_COST_CENTER' END AS reject_reason,
       CASE WHEN f.cost_center_id IS NOT NULL AND c.is_active = 0 THEN c.department_name END AS department_name
FROM invoice_feed f LEFT JOIN cost_centers c ON f.cost_center_id = c.cost_center_id)
SELECT batch_id, count(*) AS rows_in, count(*) FILTER (WHERE reject_reason IS NULL) AS rows_accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rows_rejected
FROM v GROUP BY batch_id
