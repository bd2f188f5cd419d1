WITH i AS (SELECT DISTINCT * FROM invoices), u AS (SELECT DISTINCT * FROM license_usage_log)
SELECT 'invoices' AS fact_table, 'vendor_id' AS fact_column, 'vendor_accounts' AS dimension_table,
       count(*) AS fact_rows, count(*) - count(*) FILTER (vendor_id IN (SELECT vendor_id FROM vendor_accounts)) AS unknown_rows FROM i
UNION ALL
SELECT 'invoices' AS fact_table, 'cost_center_id' AS fact_column, 'cost_centers' AS dimension_table,
       count(*) AS fact_rows, count(*) - count(*) FILTER (cost_center_id IN (SELECT cost_center_id FROM cost_centers)) AS unknown_rows FROM i
UNION ALL
SELECT 'invoices' AS fact_table, 'contract_id' AS fact_column, 'contracts' AS dimension_table,
       count(*) AS fact_rows, count(*) - count(*) FILTER (contract_id IN (SELECT contract_id FROM contracts)) AS unknown_rows FROM i
UNION ALL
SELECT 'invoices' AS fact_table, 'invoice_date' AS fact_column, 'calendar' AS dimension_table,
       count(*) AS fact_rows, count(*) - count(*) FILTER (invoice_date IS NOT NULL) AS unknown_rows FROM i
UNION ALL
SELECT 'invoices' AS fact_table, 'due_date' AS fact_column, 'calendar' AS dimension_table,
       count(*) AS fact_rows, count(*) - count(*) FILTER (due_date IS NOT NULL) AS unknown_rows FROM i
UNION ALL
SELECT 'invoices' AS fact_table, 'paid_date' AS fact_column, 'calendar' AS dimension_table,
       count(*) AS fact_rows, count(*) - count(*) FILTER (paid_date IS NOT NULL) AS unknown_rows FROM i
UNION ALL
SELECT 'license_usage_log' AS fact_table, 'license_id' AS fact_column, 'software_licenses' AS dimension_table,
       count(*) AS fact_rows, count(*) - count(*) FILTER (license_id IN (SELECT license_id FROM software_licenses)) AS unknown_rows FROM u
UNION ALL
SELECT 'license_usage_log' AS fact_table, 'snapshot_date' AS fact_column, 'calendar' AS dimension_table,
       count(*) AS fact_rows, count(*) - count(*) FILTER (snapshot_date IS NOT NULL) AS unknown_rows FROM u
