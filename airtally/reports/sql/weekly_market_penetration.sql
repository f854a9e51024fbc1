-- uses: extract_rows, subscriber_households, subscriber_geo_offset
WITH addressable AS (
    SELECT geography, count(DISTINCT nullif(bgid, '-1')) AS size
    FROM subscriber_households
    JOIN subscriber_geo_offset USING (sbsc_guid_key)
    GROUP BY ALL
)
SELECT
    client_id,
    geography,
    count(DISTINCT bgid) AS households,
    count(DISTINCT bgid) FILTER (product = 'LINEAR') AS linear_households,
    count(DISTINCT bgid) FILTER (product = 'STREAMING_TV') AS streaming_households,
    coalesce(max(size), 0) AS universe,
    households / nullif(universe, 0) AS penetration
FROM extract_rows
LEFT JOIN addressable USING (geography)
WHERE client_id IS NOT NULL AND bgid <> '-1'
GROUP BY client_id, geography
