SELECT DISTINCT * FROM (
SELECT 'software_licenses' AS table_name, 'license_type' AS column_name, 'enum' AS rule, license_id AS row_key FROM software_licenses
WHERE license_type IS NOT NULL AND license_type NOT IN ('Per-Seat', 'Enterprise', 'Open Source', 'Trial')
UNION ALL
SELECT 'hardware_assets' AS table_name, 'condition_status' AS column_name, 'enum' AS rule, asset_id AS row_key FROM hardware_assets
WHERE condition_status IS NOT NULL AND condition_status NOT IN ('Excellent', 'Good', 'Fair', 'End of Life')
UNION ALL
SELECT 'invoices' AS table_name, 'status' AS column_name, 'enum' AS rule, invoice_id AS row_key FROM invoices
WHERE status IS NOT NULL AND status NOT IN ('Paid', 'Pending', 'Overdue', 'Disputed')
UNION ALL
SELECT 'cost_centers' AS table_name, 'department_name' AS column_name, 'length' AS rule, cost_center_id AS row_key FROM cost_centers WHERE length(department_name) > 60
UNION ALL
SELECT 'cost_centers' AS table_name, 'budget_owner' AS column_name, 'length' AS rule, cost_center_id AS row_key FROM cost_centers WHERE length(budget_owner) > 100
UNION ALL
SELECT 'cost_centers' AS table_name, 'cost_center_code' AS column_name, 'length' AS rule, cost_center_id AS row_key FROM cost_centers WHERE length(cost_center_code) > 6
UNION ALL
SELECT 'vendor_accounts' AS table_name, 'vendor_name' AS column_name, 'length' AS rule, vendor_id AS row_key FROM vendor_accounts WHERE length(vendor_name) > 100
UNION ALL
SELECT 'vendor_accounts' AS table_name, 'category' AS column_name, 'length' AS rule, vendor_id AS row_key FROM vendor_accounts WHERE length(category) > 40
UNION ALL
SELECT 'vendor_accounts' AS table_name, 'region' AS column_name, 'length' AS rule, vendor_id AS row_key FROM vendor_accounts WHERE length(region) > 10
UNION ALL
SELECT 'vendor_accounts' AS table_name, 'status' AS column_name, 'length' AS rule, vendor_id AS row_key FROM vendor_accounts WHERE length(status) > 20
UNION ALL
SELECT 'vendor_accounts' AS table_name, 'account_manager' AS column_name, 'length' AS rule, vendor_id AS row_key FROM vendor_accounts WHERE length(account_manager) > 100
UNION ALL
SELECT 'contracts' AS table_name, 'contract_name' AS column_name, 'length' AS rule, contract_id AS row_key FROM contracts WHERE length(contract_name) > 200
UNION ALL
SELECT 'contracts' AS table_name, 'contract_type' AS column_name, 'length' AS rule, contract_id AS row_key FROM contracts WHERE length(contract_type) > 50
UNION ALL
SELECT 'contracts' AS table_name, 'status' AS column_name, 'length' AS rule, contract_id AS row_key FROM contracts WHERE length(status) > 20
UNION ALL
SELECT 'contracts' AS table_name, 'signed_by' AS column_name, 'length' AS rule, contract_id AS row_key FROM contracts WHERE length(signed_by) > 100
UNION ALL
SELECT 'employees' AS table_name, 'first_name' AS column_name, 'length' AS rule, employee_id AS row_key FROM employees WHERE length(first_name) > 50
UNION ALL
SELECT 'employees' AS table_name, 'last_name' AS column_name, 'length' AS rule, employee_id AS row_key FROM employees WHERE length(last_name) > 50
UNION ALL
SELECT 'employees' AS table_name, 'email' AS column_name, 'length' AS rule, employee_id AS row_key FROM employees WHERE length(email) > 120
UNION ALL
SELECT 'employees' AS table_name, 'location' AS column_name, 'length' AS rule, employee_id AS row_key FROM employees WHERE length(location) > 60
UNION ALL
SELECT 'employees' AS table_name, 'job_title' AS column_name, 'length' AS rule, employee_id AS row_key FROM employees WHERE length(job_title) > 80
UNION ALL
SELECT 'software_licenses' AS table_name, 'product_name' AS column_name, 'length' AS rule, license_id AS row_key FROM software_licenses WHERE length(product_name) > 100
UNION ALL
SELECT 'software_licenses' AS table_name, 'category' AS column_name, 'length' AS rule, license_id AS row_key FROM software_licenses WHERE length(category) > 40
UNION ALL
SELECT 'hardware_assets' AS table_name, 'asset_tag' AS column_name, 'length' AS rule, asset_id AS row_key FROM hardware_assets WHERE length(asset_tag) > 20
UNION ALL
SELECT 'hardware_assets' AS table_name, 'category' AS column_name, 'length' AS rule, asset_id AS row_key FROM hardware_assets WHERE length(category) > 40
UNION ALL
SELECT 'hardware_assets' AS table_name, 'make' AS column_name, 'length' AS rule, asset_id AS row_key FROM hardware_assets WHERE length(make) > 50
UNION ALL
SELECT 'hardware_assets' AS table_name, 'model' AS column_name, 'length' AS rule, asset_id AS row_key FROM hardware_assets WHERE length(model) > 100
UNION ALL
SELECT 'hardware_assets' AS table_name, 'serial_number' AS column_name, 'length' AS rule, asset_id AS row_key FROM hardware_assets WHERE length(serial_number) > 30
UNION ALL
SELECT 'hardware_assets' AS table_name, 'location' AS column_name, 'length' AS rule, asset_id AS row_key FROM hardware_assets WHERE length(location) > 60
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_number' AS column_name, 'length' AS rule, invoice_id AS row_key FROM invoices WHERE length(invoice_number) > 20
UNION ALL
SELECT 'invoices' AS table_name, 'currency' AS column_name, 'length' AS rule, invoice_id AS row_key FROM invoices WHERE length(currency) > 3
UNION ALL
SELECT 'invoices' AS table_name, 'category' AS column_name, 'length' AS rule, invoice_id AS row_key FROM invoices WHERE length(category) > 50
UNION ALL
SELECT 'invoices' AS table_name, 'description' AS column_name, 'length' AS rule, invoice_id AS row_key FROM invoices WHERE length(description) > 200
)
