WITH fits AS (
    SELECT i.invoice_id, c.contract_id, c.start_date, coalesce(c.cost_center_id = i.cost_center_id, false) AS same
    FROM (SELECT DISTINCT * FROM invoices WHERE contract_id IS NULL) i
    JOIN contracts c ON c.vendor_id = i.vendor_id AND i.invoice_date BETWEEN c.start_date AND c.end_date
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY invoice_id) AS n,
           row_number() OVER (PARTITION BY invoice_id ORDER BY same DESC, start_date DESC, contract_id) AS place
    FROM fits
)
SELECT invoice_id, contract_id AS suggested_contract_id, n AS fitting_contracts, same AS same_cost_center
FROM ranked WHERE place = 1
