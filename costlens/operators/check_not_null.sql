SELECT DISTINCT * FROM (
SELECT 'cost_centers' AS table_name, 'cost_center_id' AS column_name, CAST(cost_center_id AS VARCHAR) AS row_key FROM cost_centers WHERE cost_center_id IS NULL
UNION ALL
SELECT 'cost_centers' AS table_name, 'department_name' AS column_name, CAST(cost_center_id AS VARCHAR) AS row_key FROM cost_centers WHERE department_name IS NULL
UNION ALL
SELECT 'cost_centers' AS table_name, 'annual_budget' AS column_name, CAST(cost_center_id AS VARCHAR) AS row_key FROM cost_centers WHERE annual_budget IS NULL
UNION ALL
SELECT 'vendor_accounts' AS table_name, 'vendor_id' AS column_name, CAST(vendor_id AS VARCHAR) AS row_key FROM vendor_accounts WHERE vendor_id IS NULL
UNION ALL
SELECT 'vendor_accounts' AS table_name, 'vendor_name' AS column_name, CAST(vendor_id AS VARCHAR) AS row_key FROM vendor_accounts WHERE vendor_name IS NULL
UNION ALL
SELECT 'contracts' AS table_name, 'contract_id' AS column_name, CAST(contract_id AS VARCHAR) AS row_key FROM contracts WHERE contract_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, 'vendor_id' AS column_name, CAST(contract_id AS VARCHAR) AS row_key FROM contracts WHERE vendor_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, 'cost_center_id' AS column_name, CAST(contract_id AS VARCHAR) AS row_key FROM contracts WHERE cost_center_id IS NULL
UNION ALL
SELECT 'employees' AS table_name, 'employee_id' AS column_name, CAST(employee_id AS VARCHAR) AS row_key FROM employees WHERE employee_id IS NULL
UNION ALL
SELECT 'software_licenses' AS table_name, 'license_id' AS column_name, CAST(license_id AS VARCHAR) AS row_key FROM software_licenses WHERE license_id IS NULL
UNION ALL
SELECT 'software_licenses' AS table_name, 'vendor_id' AS column_name, CAST(license_id AS VARCHAR) AS row_key FROM software_licenses WHERE vendor_id IS NULL
UNION ALL
SELECT 'software_licenses' AS table_name, 'cost_center_id' AS column_name, CAST(license_id AS VARCHAR) AS row_key FROM software_licenses WHERE cost_center_id IS NULL
UNION ALL
SELECT 'hardware_assets' AS table_name, 'asset_id' AS column_name, CAST(asset_id AS VARCHAR) AS row_key FROM hardware_assets WHERE asset_id IS NULL
UNION ALL
SELECT 'hardware_assets' AS table_name, 'cost_center_id' AS column_name, CAST(asset_id AS VARCHAR) AS row_key FROM hardware_assets WHERE cost_center_id IS NULL
UNION ALL
SELECT 'license_usage_log' AS table_name, 'log_id' AS column_name, CAST(log_id AS VARCHAR) AS row_key FROM license_usage_log WHERE log_id IS NULL
UNION ALL
SELECT 'license_usage_log' AS table_name, 'license_id' AS column_name, CAST(log_id AS VARCHAR) AS row_key FROM license_usage_log WHERE license_id IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE invoice_id IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'vendor_id' AS column_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE vendor_id IS NULL
UNION ALL
SELECT 'invoices' AS table_name, 'cost_center_id' AS column_name, CAST(invoice_id AS VARCHAR) AS row_key FROM invoices WHERE cost_center_id IS NULL
)
