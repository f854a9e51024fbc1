-- uses: distinct_exposures
WITH steps AS (
    SELECT
        *,
        product IS DISTINCT FROM
            lag(product) OVER (PARTITION BY client_id, bgid ORDER BY seen_ts, product) AS starts_run
    FROM distinct_exposures
    WHERE seen_ts IS NOT NULL
)
SELECT
    client_id,
    bgid,
    string_agg(product, '>' ORDER BY seen_ts, product) FILTER (starts_run) AS path,
    count(*) AS exposures,
    count(*) FILTER (starts_run) - 1 AS switches,
    min(seen_ts) AS first_ts,
    max(seen_ts) AS last_ts
FROM steps
GROUP BY ALL
