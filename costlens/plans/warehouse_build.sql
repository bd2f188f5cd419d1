WITH
d_cc AS (SELECT DISTINCT * FROM cost_centers),
c_cc AS (
  SELECT * FROM d_cc
  WHERE cost_center_id IS NOT NULL AND department_name IS NOT NULL AND annual_budget IS NOT NULL
    AND coalesce(length(department_name) <= 60, true) AND coalesce(length(budget_owner) <= 100, true)
    AND coalesce(length(cost_center_code) <= 6, true)
    AND cost_center_id IN (SELECT cost_center_id FROM d_cc GROUP BY 1 HAVING count(*) = 1)),
d_va AS (SELECT DISTINCT * FROM vendor_accounts),
c_va AS (
  SELECT * FROM d_va
  WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL
    AND coalesce(length(vendor_name) <= 100, true) AND coalesce(length(category) <= 40, true)
    AND coalesce(length(region) <= 10, true) AND coalesce(length(status) <= 20, true)
    AND coalesce(length(account_manager) <= 100, true)
    AND vendor_id IN (SELECT vendor_id FROM d_va GROUP BY 1 HAVING count(*) = 1)),
d_ct AS (SELECT DISTINCT * FROM contracts),
c_ct AS (
  SELECT * FROM d_ct
  WHERE contract_id IS NOT NULL AND vendor_id IS NOT NULL AND cost_center_id IS NOT NULL
    AND coalesce(length(contract_name) <= 200, true) AND coalesce(length(contract_type) <= 50, true)
    AND coalesce(length(status) <= 20, true) AND coalesce(length(signed_by) <= 100, true)
    AND contract_id IN (SELECT contract_id FROM d_ct GROUP BY 1 HAVING count(*) = 1)
    AND vendor_id IN (SELECT vendor_id FROM c_va)
    AND cost_center_id IN (SELECT cost_center_id FROM c_cc)),
d_em AS (SELECT DISTINCT * FROM employees),
c_em AS (
  SELECT * FROM d_em
  WHERE employee_id IS NOT NULL
    AND coalesce(length(first_name) <= 50, true) AND coalesce(length(last_name) <= 50, true)
    AND coalesce(length(email) <= 120, true) AND coalesce(length(location) <= 60, true)
    AND coalesce(length(job_title) <= 80, true)
    AND employee_id IN (SELECT employee_id FROM d_em GROUP BY 1 HAVING count(*) = 1)
    AND (cost_center_id IS NULL OR cost_center_id IN (SELECT cost_center_id FROM c_cc))),
d_sl AS (SELECT DISTINCT * FROM software_licenses),
c_sl AS (
  SELECT * FROM d_sl
  WHERE license_id IS NOT NULL AND vendor_id IS NOT NULL AND cost_center_id IS NOT NULL
    AND coalesce(license_type IN ('Per-Seat', 'Enterprise', 'Open Source', 'Trial'), true)
    AND coalesce(length(product_name) <= 100, true) AND coalesce(length(category) <= 40, true)
    AND license_id IN (SELECT license_id FROM d_sl GROUP BY 1 HAVING count(*) = 1)
    AND vendor_id IN (SELECT vendor_id FROM c_va)
    AND cost_center_id IN (SELECT cost_center_id FROM c_cc)
    AND (contract_id IS NULL OR contract_id IN (SELECT contract_id FROM c_ct))),
d_ha AS (SELECT DISTINCT * FROM hardware_assets),
c_ha AS (
  SELECT * FROM d_ha
  WHERE asset_id IS NOT NULL AND cost_center_id IS NOT NULL
    AND coalesce(condition_status IN ('Excellent', 'Good', 'Fair', 'End of Life'), true)
    AND coalesce(length(asset_tag) <= 20, true) AND coalesce(length(category) <= 40, true)
    AND coalesce(length(make) <= 50, true) AND coalesce(length(model) <= 100, true)
    AND coalesce(length(serial_number) <= 30, true) AND coalesce(length(location) <= 60, true)
    AND asset_id IN (SELECT asset_id FROM d_ha GROUP BY 1 HAVING count(*) = 1)
    AND cost_center_id IN (SELECT cost_center_id FROM c_cc)
    AND (assigned_to_employee IS NULL OR assigned_to_employee IN (SELECT employee_id FROM c_em))),
d_ul AS (SELECT DISTINCT * FROM license_usage_log),
c_ul AS (
  SELECT * FROM d_ul
  WHERE log_id IS NOT NULL AND license_id IS NOT NULL
    AND log_id IN (SELECT log_id FROM d_ul GROUP BY 1 HAVING count(*) = 1)
    AND license_id IN (SELECT license_id FROM c_sl)),
d_in AS (SELECT DISTINCT * FROM invoices),
c_in AS (
  SELECT * FROM d_in
  WHERE invoice_id IS NOT NULL AND vendor_id IS NOT NULL AND cost_center_id IS NOT NULL
    AND coalesce(status IN ('Paid', 'Pending', 'Overdue', 'Disputed'), true)
    AND coalesce(length(invoice_number) <= 20, true) AND coalesce(length(currency) <= 3, true)
    AND coalesce(length(category) <= 50, true) AND coalesce(length(description) <= 200, true)
    AND invoice_id IN (SELECT invoice_id FROM d_in GROUP BY 1 HAVING count(*) = 1)
    AND vendor_id IN (SELECT vendor_id FROM c_va)
    AND cost_center_id IN (SELECT cost_center_id FROM c_cc)
    AND (contract_id IS NULL OR contract_id IN (SELECT contract_id FROM c_ct)))
SELECT 'cost_centers' AS table_name, (SELECT count(*) FROM cost_centers) AS rows_read,
       (SELECT count(*) FROM c_cc) AS rows_written, (SELECT count(*) FROM d_cc) - (SELECT count(*) FROM c_cc) AS rows_quarantined
UNION ALL
SELECT 'vendor_accounts', (SELECT count(*) FROM vendor_accounts), (SELECT count(*) FROM c_va),
       (SELECT count(*) FROM d_va) - (SELECT count(*) FROM c_va)
UNION ALL
SELECT 'contracts', (SELECT count(*) FROM contracts), (SELECT count(*) FROM c_ct),
       (SELECT count(*) FROM d_ct) - (SELECT count(*) FROM c_ct)
UNION ALL
SELECT 'employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM c_em),
       (SELECT count(*) FROM d_em) - (SELECT count(*) FROM c_em)
UNION ALL
SELECT 'software_licenses', (SELECT count(*) FROM software_licenses), (SELECT count(*) FROM c_sl),
       (SELECT count(*) FROM d_sl) - (SELECT count(*) FROM c_sl)
UNION ALL
SELECT 'hardware_assets', (SELECT count(*) FROM hardware_assets), (SELECT count(*) FROM c_ha),
       (SELECT count(*) FROM d_ha) - (SELECT count(*) FROM c_ha)
UNION ALL
SELECT 'license_usage_log', (SELECT count(*) FROM license_usage_log), (SELECT count(*) FROM c_ul),
       (SELECT count(*) FROM d_ul) - (SELECT count(*) FROM c_ul)
UNION ALL
SELECT 'invoices', (SELECT count(*) FROM invoices), (SELECT count(*) FROM c_in),
       (SELECT count(*) FROM d_in) - (SELECT count(*) FROM c_in)
