WITH inv AS (SELECT DISTINCT * FROM invoices),
g AS (SELECT CASE WHEN is_capex = 1 THEN 'CapEx' ELSE 'OpEx' END AS financial_type,
             count(*) AS invoice_count, sum(amount_gross) AS s
      FROM inv GROUP BY 1),
t AS (SELECT sum(s) AS tot FROM g)
SELECT financial_type, invoice_count, CAST(s AS DECIMAL(38,2)) AS total_spend, CASE WHEN (tot) <> 0 THEN CAST((sign(CAST((s)*100 AS HUGEINT))*sign(CAST((tot)*100 AS HUGEINT))*((2*abs(CAST((s)*100 AS HUGEINT))*10000 + abs(CAST((tot)*100 AS HUGEINT))) // (2*abs(CAST((tot)*100 AS HUGEINT))))) AS DECIMAL(38,0)) * 0.01 END AS share_pct
FROM g CROSS JOIN t
