WITH rates AS (
    SELECT lower(trim(currency)) AS code, rate_date, arg_max(rate_to_pln, rate_id) AS rate FROM exchange_rates GROUP BY 1, 2
), inv AS (
    SELECT DISTINCT invoice_id, contract_id, invoice_date, lower(trim(currency)) AS code, amount_gross FROM invoices WHERE contract_id IS NOT NULL
), valued AS (
    SELECT i.*, round(amount_gross * CASE WHEN i.code = 'pln' THEN 1 ELSE r.rate END, 2) AS pln
    FROM inv i ASOF LEFT JOIN rates r ON i.code = r.code AND i.invoice_date >= r.rate_date
), placed AS (
    SELECT v.*, c.annual_value, CASE WHEN invoice_date BETWEEN start_date AND end_date THEN
        (SELECT max(n) FROM range(1, 60) y(n) WHERE c.start_date + to_years((n - 1)::INT) <= v.invoice_date) END AS contract_year
    FROM valued v JOIN contracts c USING (contract_id)
), sums AS (
    SELECT contract_id, contract_year, count(*) AS invoice_count, coalesce(sum(pln), 0) AS billed_pln,
           CASE WHEN contract_year IS NULL THEN 0 ELSE any_value(annual_value) END AS agreed_pln,
           count_if(amount_gross IS NOT NULL AND pln IS NULL) AS unconverted_count
    FROM placed GROUP BY 1, 2
)
SELECT contract_id, contract_year, invoice_count, billed_pln, agreed_pln,
       CASE WHEN agreed_pln IS NOT NULL THEN greatest(billed_pln - agreed_pln, 0) END AS excess_pln, unconverted_count
FROM sums
