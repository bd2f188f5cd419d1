SELECT 'cost_centers' AS table_name, count(*) AS row_count FROM cost_centers
UNION ALL
SELECT 'vendor_accounts' AS table_name, count(*) AS row_count FROM vendor_accounts
UNION ALL
SELECT 'contracts' AS table_name, count(*) AS row_count FROM contracts
UNION ALL
SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL
SELECT 'software_licenses' AS table_name, count(*) AS row_count FROM software_licenses
UNION ALL
SELECT 'hardware_assets' AS table_name, count(*) AS row_count FROM hardware_assets
UNION ALL
SELECT 'license_usage_log' AS table_name, count(*) AS row_count FROM license_usage_log
UNION ALL
SELECT 'invoices' AS table_name, count(*) AS row_count FROM invoices
UNION ALL
SELECT 'invoice_feed' AS table_name, count(*) AS row_count FROM invoice_feed
