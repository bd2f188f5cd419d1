WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC, batch_id DESC,
                                          cost_center_id DESC NULLS LAST, amount_gross DESC NULLS LAST) AS rn
    FROM invoice_feed)
  WHERE rn = 1)
SELECT cost_center_id, count(*) AS invoice_count, CAST(sum(amount_gross) AS DECIMAL(38,2)) AS total_gross
FROM v GROUP BY cost_center_id
