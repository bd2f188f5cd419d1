WITH rates AS (
    SELECT lower(trim(currency)) AS code, rate_date, arg_max(rate_to_pln, rate_id) AS rate FROM exchange_rates GROUP BY 1, 2
), inv AS (SELECT DISTINCT *, lower(trim(currency)) AS code FROM invoices),
valued AS (
    SELECT year(invoice_date) AS invoice_year, cost_center_id, category, CASE WHEN is_capex = 1 THEN 'CapEx' ELSE 'OpEx' END AS financial_type,
           vendor_id, amount_gross, round(amount_gross * CASE WHEN i.code = 'pln' THEN 1 ELSE r.rate END, 2) AS pln
    FROM inv i ASOF LEFT JOIN rates r ON i.code = r.code AND i.invoice_date >= r.rate_date
)
SELECT concat_ws(',', CASE WHEN grouping(invoice_year) = 0 THEN 'invoice_year' END, CASE WHEN grouping(cost_center_id) = 0 THEN 'cost_center_id' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(financial_type) = 0 THEN 'financial_type' END) AS filters,
       invoice_year, cost_center_id, category, financial_type, count(*) AS invoice_count, coalesce(sum(pln), 0) AS spend_pln,
       count_if(amount_gross IS NOT NULL AND pln IS NULL) AS unconverted_count, count(DISTINCT vendor_id)::DOUBLE AS vendor_count
FROM valued GROUP BY CUBE (invoice_year, cost_center_id, category, financial_type)
