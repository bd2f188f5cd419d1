WITH inv AS (SELECT DISTINCT * FROM invoices),
y AS (
  SELECT vendor_id, CAST(year(invoice_date) AS INTEGER) AS invoice_year, count(*) AS invoice_count,
         sum(amount_gross) AS s
  FROM inv WHERE vendor_id IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY 1, 2),
t AS (
  SELECT y.vendor_id, v.vendor_name, y.invoice_year, y.invoice_count, y.s, p.s AS prev, y.s - p.s AS ch
  FROM y
  LEFT JOIN y p ON p.vendor_id = y.vendor_id AND p.invoice_year = y.invoice_year - 1
  LEFT JOIN vendor_accounts v ON v.vendor_id = y.vendor_id)
SELECT vendor_id, vendor_name, invoice_year, invoice_count,
       CAST(s AS DECIMAL(38,2)) AS total_spend, CAST(prev AS DECIMAL(38,2)) AS previous_year_spend,
       CAST(ch AS DECIMAL(38,2)) AS spend_change,
       CASE WHEN prev <> 0 THEN CAST((sign(CAST((ch)*100 AS HUGEINT))*sign(CAST((prev)*100 AS HUGEINT))*((2*abs(CAST((ch)*100 AS HUGEINT))*10000 + abs(CAST((prev)*100 AS HUGEINT))) // (2*abs(CAST((prev)*100 AS HUGEINT))))) AS DECIMAL(38,0)) * 0.01 END AS change_pct
FROM t
