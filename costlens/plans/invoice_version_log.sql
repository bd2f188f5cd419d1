WITH delivered AS (
    SELECT DISTINCT * FROM invoice_feed
), valid AS (
    SELECT *, received_at::TIMESTAMP::DATE AS change_date FROM delivered
    QUALIFY count(*) OVER (PARTITION BY invoice_id, received_at, batch_id) = 1
), versions AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY invoice_id, change_date ORDER BY received_at DESC, batch_id DESC) = 1
), changes AS (
    SELECT change_date, 1 AS c, * EXCLUDE (change_date, batch_id, received_at) FROM versions
    UNION ALL
    SELECT v.next_date, -1, * EXCLUDE (change_date, batch_id, received_at, next_date)
    FROM (SELECT *, lead(change_date) OVER (PARTITION BY invoice_id ORDER BY change_date) AS next_date FROM versions) v
    WHERE v.next_date IS NOT NULL
    UNION ALL
    SELECT f.first_date, -1, i.* FROM invoices i
    JOIN (SELECT invoice_id, min(change_date) AS first_date FROM versions GROUP BY 1) f USING (invoice_id)
)
SELECT change_date, sum(c) AS copies_change, * EXCLUDE (change_date, c) FROM changes GROUP BY ALL HAVING sum(c) <> 0
