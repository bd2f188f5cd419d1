WITH lic AS (SELECT * FROM software_licenses WHERE license_type = 'Per-Seat'),
bought AS (
    SELECT vendor_id, product_name, coalesce(sum(seats_purchased) FILTER (is_active = 1), 0) AS entitled, max(unit_price_monthly) AS price
    FROM lic GROUP BY 1, 2
), held AS (
    SELECT vendor_id, product_name, count(DISTINCT employee_id) + count_if(employee_id IS NULL) AS needed
    FROM license_assignments a JOIN lic USING (license_id) WHERE released_date IS NULL GROUP BY 1, 2
), both_sides AS (
    SELECT b.*, coalesce(h.needed, 0) AS needed, greatest(coalesce(h.needed, 0) - b.entitled, 0) AS missing
    FROM bought b LEFT JOIN held h ON b.vendor_id IS NOT DISTINCT FROM h.vendor_id AND b.product_name IS NOT DISTINCT FROM h.product_name
)
SELECT vendor_id, product_name, entitled AS entitled_seats, needed AS needed_seats, missing AS missing_seats,
       CASE WHEN missing = 0 THEN 0 ELSE missing * 12 * price END AS missing_annual_cost
FROM both_sides
