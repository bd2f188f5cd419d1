WITH n AS (
  SELECT vendor_id, vendor_name,
         lower(regexp_replace(regexp_replace(vendor_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_name
  FROM vendor_accounts WHERE vendor_name IS NOT NULL),
g AS (
  SELECT normalized_name, count(DISTINCT vendor_id) AS group_size, min(vendor_id) AS group_first_id
  FROM n GROUP BY normalized_name HAVING count(DISTINCT vendor_id) >= 2)
SELECT n.vendor_id, n.vendor_name, n.normalized_name, g.group_size, g.group_first_id
FROM n JOIN g ON n.normalized_name = g.normalized_name
