SELECT product_name, count(*) AS license_count, CAST(sum(seats_purchased) AS BIGINT) AS seats_purchased,
       CAST(sum(seats_used) AS BIGINT) AS seats_used,
       CASE WHEN sum(seats_purchased) <> 0 THEN CAST(sum(seats_used) AS DOUBLE) / CAST(sum(seats_purchased) AS DOUBLE) END
         AS utilization_ratio
FROM software_licenses WHERE is_active = 1 GROUP BY product_name
