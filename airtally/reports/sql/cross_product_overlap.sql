-- uses: distinct_exposures
WITH reach AS (
    SELECT
        client_id,
        count(DISTINCT bgid) AS either,
        count(DISTINCT bgid) FILTER (product = 'LINEAR') AS linear,
        count(DISTINCT bgid) FILTER (product = 'STREAMING_TV') AS streaming
    FROM distinct_exposures
    WHERE product IN ('LINEAR', 'STREAMING_TV')
    GROUP BY ALL
)
SELECT
    client_id,
    either - streaming AS linear_only,
    either - linear AS streaming_only,
    linear + streaming - either AS both_products,
    streaming_only / nullif(linear, 0) AS incremental_reach
FROM reach
