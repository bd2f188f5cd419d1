WITH inv AS (SELECT DISTINCT * FROM invoices),
known AS (
  SELECT count(*) AS n FROM inv
  WHERE vendor_id IN (SELECT vendor_id FROM vendor_accounts)
    AND cost_center_id IN (SELECT cost_center_id FROM cost_centers))
SELECT 'v_master_it_spend' AS view_name, n AS row_count FROM known
UNION ALL
SELECT 'v_final_spend_analysis', n FROM known
UNION ALL
SELECT 'v_contract_expiry_alerts', count(*) FROM contracts
WHERE status = 'Active' AND end_date - notice_period_days BETWEEN DATE '2025-12-31' AND DATE '2026-01-30'
  AND vendor_id IN (SELECT vendor_id FROM vendor_accounts)
  AND cost_center_id IN (SELECT cost_center_id FROM cost_centers)
