SELECT CAST(date_trunc('month', renewal_date) AS DATE) AS month_start,
       count(*) AS license_count,
       CAST(sum(annual_cost) AS DECIMAL(38,2)) AS annual_cost,
       coalesce(sum(CASE WHEN seats_purchased > seats_used THEN seats_purchased - seats_used END), 0) AS unused_seats
FROM software_licenses
WHERE is_active = 1 AND renewal_date IS NOT NULL
GROUP BY 1
