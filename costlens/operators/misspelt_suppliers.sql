WITH RECURSIVE accounts AS (
    SELECT vendor_id, vendor_name,
           lower(regexp_replace(regexp_replace(vendor_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS x
    FROM vendor_accounts
), names AS (SELECT DISTINCT x FROM accounts WHERE length(x) >= 8),
links AS (SELECT a.x AS a, b.x AS b FROM names a JOIN names b ON a.x <> b.x AND damerau_levenshtein(a.x, b.x) = 1),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
grouped AS (SELECT v.vendor_id, v.vendor_name, (SELECT min(w.vendor_id) FROM reach r JOIN accounts w ON w.x = r.b WHERE r.a = v.x) AS g
            FROM accounts v WHERE v.x IN (SELECT a FROM links))
SELECT vendor_id, vendor_name, g AS group_id, count(*) OVER (PARTITION BY g) AS group_accounts FROM grouped
