WITH rates AS (
    SELECT lower(trim(currency)) AS code, rate_date, arg_max(rate_to_pln, rate_id) AS rate
    FROM exchange_rates GROUP BY 1, 2
), inv AS (
    SELECT DISTINCT invoice_id, vendor_id, invoice_date, lower(trim(currency)) AS code, amount_gross
    FROM invoices
    WHERE category = 'Cloud Services' AND vendor_id IS NOT NULL AND invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), valued AS (
    SELECT vendor_id, date_trunc('month', invoice_date) AS month,
           round(amount_gross * CASE WHEN i.code = 'pln' THEN 1 ELSE r.rate END, 2) AS pln
    FROM inv i ASOF LEFT JOIN rates r ON i.code = r.code AND i.invoice_date >= r.rate_date
), used AS (
    SELECT vendor_id, month, greatest(sum(pln), 0) AS u FROM valued GROUP BY 1, 2 HAVING sum(pln) > 0
), levels AS (SELECT vendor_id, u AS c FROM used UNION SELECT vendor_id, 0 FROM used),
costs AS (
    SELECT l.vendor_id, c, 12 * c * 0.7 + sum(greatest(u - c, 0)) AS cost, sum(u) AS total
    FROM levels l JOIN used USING (vendor_id) GROUP BY 1, 2
)
SELECT vendor_id, arg_min(c, (cost, c)) AS commitment_pln, any_value(total) AS on_demand_cost, round(min(cost), 2) AS best_cost
FROM costs GROUP BY 1
