SELECT 'cost_centers' AS table_name, 'cost_center_id' AS column_name, CAST(cost_center_id AS VARCHAR) AS value, count(*) AS row_count
FROM cost_centers WHERE cost_center_id IS NOT NULL GROUP BY cost_center_id HAVING count(*) > 1
UNION ALL
SELECT 'cost_centers' AS table_name, 'cost_center_code' AS column_name, CAST(cost_center_code AS VARCHAR) AS value, count(*) AS row_count
FROM cost_centers WHERE cost_center_code IS NOT NULL GROUP BY cost_center_code HAVING count(*) > 1
UNION ALL
SELECT 'vendor_accounts' AS table_name, 'vendor_id' AS column_name, CAST(vendor_id AS VARCHAR) AS value, count(*) AS row_count
FROM vendor_accounts WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1
UNION ALL
SELECT 'contracts' AS table_name, 'contract_id' AS column_name, CAST(contract_id AS VARCHAR) AS value, count(*) AS row_count
FROM contracts WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'employee_id' AS column_name, CAST(employee_id AS VARCHAR) AS value, count(*) AS row_count
FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'email' AS column_name, CAST(email AS VARCHAR) AS value, count(*) AS row_count
FROM employees WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'software_licenses' AS table_name, 'license_id' AS column_name, CAST(license_id AS VARCHAR) AS value, count(*) AS row_count
FROM software_licenses WHERE license_id IS NOT NULL GROUP BY license_id HAVING count(*) > 1
UNION ALL
SELECT 'hardware_assets' AS table_name, 'asset_id' AS column_name, CAST(asset_id AS VARCHAR) AS value, count(*) AS row_count
FROM hardware_assets WHERE asset_id IS NOT NULL GROUP BY asset_id HAVING count(*) > 1
UNION ALL
SELECT 'hardware_assets' AS table_name, 'asset_tag' AS column_name, CAST(asset_tag AS VARCHAR) AS value, count(*) AS row_count
FROM hardware_assets WHERE asset_tag IS NOT NULL GROUP BY asset_tag HAVING count(*) > 1
UNION ALL
SELECT 'hardware_assets' AS table_name, 'serial_number' AS column_name, CAST(serial_number AS VARCHAR) AS value, count(*) AS row_count
FROM hardware_assets WHERE serial_number IS NOT NULL GROUP BY serial_number HAVING count(*) > 1
UNION ALL
SELECT 'license_usage_log' AS table_name, 'log_id' AS column_name, CAST(log_id AS VARCHAR) AS value, count(*) AS row_count
FROM license_usage_log WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, CAST(invoice_id AS VARCHAR) AS value, count(*) AS row_count
FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_number' AS column_name, CAST(invoice_number AS VARCHAR) AS value, count(*) AS row_count
FROM invoices WHERE invoice_number IS NOT NULL GROUP BY invoice_number HAVING count(*) > 1
