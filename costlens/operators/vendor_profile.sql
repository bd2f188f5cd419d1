WITH inv AS (SELECT DISTINCT * FROM invoices),
paid AS (
  SELECT v.vendor_id, v.vendor_name, v.category, v.preferred, sum(i.amount_gross) AS s, count(*) AS invoice_count
  FROM inv i JOIN vendor_accounts v ON i.vendor_id = v.vendor_id
  WHERE i.status = 'Paid'
  GROUP BY v.vendor_id, v.vendor_name, v.category, v.preferred),
tot AS (SELECT sum(s) AS tot FROM paid),
conc AS (
  SELECT vendor_id, vendor_name, category, preferred, CAST(s AS DECIMAL(38,2)) AS total_spend, invoice_count,
         CASE WHEN (tot) <> 0 THEN CAST((sign(CAST((s)*100 AS HUGEINT))*sign(CAST((tot)*100 AS HUGEINT))*((2*abs(CAST((s)*100 AS HUGEINT))*10000 + abs(CAST((tot)*100 AS HUGEINT))) // (2*abs(CAST((tot)*100 AS HUGEINT))))) AS DECIMAL(38,0)) * 0.01 END AS share_pct
  FROM paid CROSS JOIN tot),
st AS (
  SELECT vendor_id, count(*) AS n, CAST(sum(paid_date - due_date) AS HUGEINT) AS ds,
         CAST(count(paid_date - due_date) AS HUGEINT) AS dn, count(*) FILTER (WHERE status = 'Disputed') AS disputed
  FROM inv GROUP BY vendor_id),
score AS (
  SELECT v.vendor_id, v.vendor_name, v.credit_score, coalesce(st.n, 0) AS invoice_count,
         CASE WHEN st.dn > 0 THEN CAST((sign(st.ds)*sign(st.dn)*((2*abs(st.ds)*10 + abs(st.dn)) // (2*abs(st.dn)))) AS DECIMAL(38,0)) * 0.1 END AS avg_delay_days,
         coalesce(st.disputed, 0) AS disputed_count,
         CASE WHEN coalesce(st.disputed, 0) > 2 THEN 'RISK'
              WHEN st.dn > 0 AND st.ds > 10 * st.dn THEN 'ATTENTION' ELSE 'STABLE' END AS risk_status
  FROM vendor_accounts v LEFT JOIN st ON v.vendor_id = st.vendor_id),
sp AS (SELECT vendor_id, sum(amount_gross) AS s FROM inv GROUP BY vendor_id),
ac AS (SELECT vendor_id, count(*) AS n FROM contracts WHERE status = 'Active' GROUP BY vendor_id),
lic AS (SELECT vendor_id, sum(annual_cost) AS s FROM software_licenses WHERE is_active = 1 GROUP BY vendor_id)
SELECT v.vendor_id, v.vendor_name, CAST(coalesce(sp.s, 0) AS DECIMAL(38,2)) AS total_spend,
       conc.share_pct AS paid_share_pct, CAST(coalesce(ac.n, 0) AS BIGINT) AS active_contracts,
       CAST(coalesce(lic.s, 0) AS DECIMAL(38,2)) AS license_annual_cost, score.risk_status
FROM vendor_accounts v
LEFT JOIN sp ON v.vendor_id = sp.vendor_id
LEFT JOIN conc ON v.vendor_id = conc.vendor_id
LEFT JOIN ac ON v.vendor_id = ac.vendor_id
LEFT JOIN lic ON v.vendor_id = lic.vendor_id
LEFT JOIN score ON v.vendor_id = score.vendor_id
