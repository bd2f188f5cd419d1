SELECT category, count(*) AS license_count, CAST(sum(annual_cost) AS DECIMAL(38,2)) AS annual_cost_total
FROM software_licenses WHERE is_active = 1 GROUP BY category
