SELECT CAST(date_trunc('month', k.end_date - k.notice_period_days) AS DATE) AS month_start,
       count(*) AS contract_count,
       count(*) FILTER (WHERE k.auto_renewal = 1) AS auto_renewal_count,
       CAST(sum(k.annual_value) AS DECIMAL(38,2)) AS annual_value,
       count(*) FILTER (WHERE k.end_date - k.notice_period_days < DATE '2025-12-31') AS missed_deadlines
FROM contracts k
JOIN vendor_accounts v ON k.vendor_id = v.vendor_id
JOIN cost_centers c ON k.cost_center_id = c.cost_center_id
WHERE k.status = 'Active' AND k.end_date >= DATE '2025-12-31' AND k.notice_period_days IS NOT NULL
GROUP BY 1
