SELECT 'cost_centers' AS table_name, count(*) AS rows_written FROM cost_centers
UNION ALL
SELECT 'vendor_accounts' AS table_name, count(*) AS rows_written FROM vendor_accounts
UNION ALL
SELECT 'contracts' AS table_name, count(*) AS rows_written FROM contracts
UNION ALL
SELECT 'software_licenses' AS table_name, count(*) AS rows_written FROM software_licenses
UNION ALL
SELECT 'license_usage_log' AS table_name, count(*) AS rows_written FROM license_usage_log
