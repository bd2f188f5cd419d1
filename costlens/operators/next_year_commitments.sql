WITH bounds AS (SELECT DATE '2026-01-01' AS a, DATE '2026-12-31' AS b),
running AS (
    SELECT contract_id, cost_center_id, annual_value,
           CASE WHEN auto_renewal = 1 THEN b ELSE CASE WHEN end_date < b THEN end_date ELSE CASE WHEN end_date IS NOT NULL THEN b END END END
           - greatest(start_date, a) + 1 AS days
    FROM contracts, bounds WHERE status = 'Active' AND annual_value IS NOT NULL AND start_date IS NOT NULL
), inforce AS (SELECT * FROM running WHERE days > 0),
c AS (SELECT cost_center_id, (sum(annual_value * days * 100)::HUGEINT * 2 + 365) // 730 AS cents FROM inforce GROUP BY 1),
l AS (SELECT cost_center_id, sum(annual_cost) AS v FROM software_licenses s
      WHERE is_active = 1 AND NOT EXISTS (SELECT 1 FROM inforce i WHERE i.contract_id = s.contract_id) GROUP BY 1),
h AS (SELECT cost_center_id, sum(purchase_price) AS v FROM hardware_assets, bounds
      WHERE is_active = 1 AND end_of_life_date BETWEEN a AND b GROUP BY 1),
joined AS (
    SELECT k.cost_center_id, k.annual_budget, coalesce(c.cents, 0)::DECIMAL(30,0) * 0.01 AS contract_cost,
           coalesce(l.v, 0) AS license_cost, coalesce(h.v, 0) AS refresh_cost
    FROM cost_centers k LEFT JOIN c USING (cost_center_id) LEFT JOIN l USING (cost_center_id) LEFT JOIN h USING (cost_center_id)
    WHERE k.is_active = 1
)
SELECT *, contract_cost + license_cost + refresh_cost AS committed_total,
       annual_budget - (contract_cost + license_cost + refresh_cost) AS budget_left
FROM joined
