WITH ages AS (
    SELECT model, (DATE '2025-12-31' - purchase_date) // 365 AS age, count(*) AS n, count_if(is_active = 0) AS r
    FROM hardware_assets
    WHERE model IS NOT NULL AND is_active IN (0, 1) AND purchase_date <= DATE '2025-12-31' GROUP BY 1, 2
), spans AS (
    SELECT a.model, a.age AS lo, b.age AS hi, sum(m.r) / sum(m.n) AS share
    FROM ages a JOIN ages b ON a.model = b.model AND a.age <= b.age JOIN ages m ON m.model = a.model AND m.age BETWEEN a.age AND b.age
    GROUP BY 1, 2, 3
), lowest AS (
    SELECT i.model, i.age, s.lo, min(s.share) AS share
    FROM ages i JOIN spans s ON s.model = i.model AND s.lo <= i.age AND s.hi >= i.age GROUP BY 1, 2, 3
)
SELECT i.model, i.age AS age_years, any_value(i.n) AS device_count, any_value(i.r) AS retired_count, max(l.share) AS retired_share
FROM ages i JOIN lowest l ON l.model = i.model AND l.age = i.age GROUP BY 1, 2
