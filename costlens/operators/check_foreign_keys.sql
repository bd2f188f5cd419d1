SELECT DISTINCT * FROM (
SELECT 'contracts' AS table_name, 'vendor_id' AS column_name, c.contract_id AS row_key, c.vendor_id AS missing_id
FROM contracts c WHERE c.vendor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vendor_accounts p WHERE p.vendor_id = c.vendor_id)
UNION ALL
SELECT 'contracts' AS table_name, 'cost_center_id' AS column_name, c.contract_id AS row_key, c.cost_center_id AS missing_id
FROM contracts c WHERE c.cost_center_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost_centers p WHERE p.cost_center_id = c.cost_center_id)
UNION ALL
SELECT 'employees' AS table_name, 'cost_center_id' AS column_name, c.employee_id AS row_key, c.cost_center_id AS missing_id
FROM employees c WHERE c.cost_center_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost_centers p WHERE p.cost_center_id = c.cost_center_id)
UNION ALL
SELECT 'software_licenses' AS table_name, 'vendor_id' AS column_name, c.license_id AS row_key, c.vendor_id AS missing_id
FROM software_licenses c WHERE c.vendor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vendor_accounts p WHERE p.vendor_id = c.vendor_id)
UNION ALL
SELECT 'software_licenses' AS table_name, 'cost_center_id' AS column_name, c.license_id AS row_key, c.cost_center_id AS missing_id
FROM software_licenses c WHERE c.cost_center_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost_centers p WHERE p.cost_center_id = c.cost_center_id)
UNION ALL
SELECT 'software_licenses' AS table_name, 'contract_id' AS column_name, c.license_id AS row_key, c.contract_id AS missing_id
FROM software_licenses c WHERE c.contract_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM contracts p WHERE p.contract_id = c.contract_id)
UNION ALL
SELECT 'hardware_assets' AS table_name, 'cost_center_id' AS column_name, c.asset_id AS row_key, c.cost_center_id AS missing_id
FROM hardware_assets c WHERE c.cost_center_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost_centers p WHERE p.cost_center_id = c.cost_center_id)
UNION ALL
SELECT 'hardware_assets' AS table_name, 'assigned_to_employee' AS column_name, c.asset_id AS row_key, c.assigned_to_employee AS missing_id
FROM hardware_assets c WHERE c.assigned_to_employee IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.assigned_to_employee)
UNION ALL
SELECT 'invoices' AS table_name, 'vendor_id' AS column_name, c.invoice_id AS row_key, c.vendor_id AS missing_id
FROM invoices c WHERE c.vendor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vendor_accounts p WHERE p.vendor_id = c.vendor_id)
UNION ALL
SELECT 'invoices' AS table_name, 'cost_center_id' AS column_name, c.invoice_id AS row_key, c.cost_center_id AS missing_id
FROM invoices c WHERE c.cost_center_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost_centers p WHERE p.cost_center_id = c.cost_center_id)
UNION ALL
SELECT 'invoices' AS table_name, 'contract_id' AS column_name, c.invoice_id AS row_key, c.contract_id AS missing_id
FROM invoices c WHERE c.contract_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM contracts p WHERE p.contract_id = c.contract_id)
UNION ALL
SELECT 'license_usage_log' AS table_name, 'license_id' AS column_name, c.log_id AS row_key, c.license_id AS missing_id
FROM license_usage_log c WHERE c.license_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM software_licenses p WHERE p.license_id = c.license_id)
)
