WITH inv AS (SELECT DISTINCT * FROM invoices WHERE vendor_id IS NOT NULL AND amount_gross IS NOT NULL),
m AS (SELECT vendor_id, median(CAST(amount_gross AS DOUBLE)) AS vendor_median FROM inv
      GROUP BY vendor_id HAVING count(*) >= 5)
SELECT i.invoice_id, i.vendor_id, i.amount_gross, m.vendor_median,
       CAST(i.amount_gross AS DOUBLE) / m.vendor_median AS ratio
FROM inv i JOIN m ON i.vendor_id = m.vendor_id
WHERE m.vendor_median > 0 AND CAST(i.amount_gross AS DOUBLE) > 10 * m.vendor_median
