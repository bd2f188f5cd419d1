SELECT category, count(*) AS asset_count, CAST(sum(current_book_value) AS DECIMAL(38,2)) AS book_value_total
FROM hardware_assets WHERE is_active = 1 GROUP BY category
