-- uses: two_newest_loads
SELECT
    client_id,
    product,
    count(*) FILTER (age = 2) AS old_rows,
    count(*) FILTER (age = 1) AS new_rows,
    new_rows / nullif(old_rows, 0) AS ratio,
    CASE
        WHEN old_rows = 0 THEN 'new'
        WHEN new_rows = 0 THEN 'gone'
        WHEN ratio < 0.5 THEN 'fell'
        WHEN ratio > 2 THEN 'rose'
        ELSE 'steady'
    END AS status
FROM two_newest_loads
GROUP BY client_id, product
