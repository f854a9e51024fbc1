-- uses: subscriber_households
SELECT
    sbsc_guid_key,
    count(*) FILTER (product = 'LINEAR') AS linear_ids,
    count(*) FILTER (product = 'STREAMING_TV') AS streaming_ids,
    count(*) - count(DISTINCT bgid) AS shared_ids,
    CASE
        WHEN streaming_ids = 0 THEN 'linear_only'
        WHEN linear_ids = 0 THEN 'streaming_only'
        WHEN shared_ids = 0 THEN 'disjoint'
        ELSE 'partial'
    END AS conflict
FROM subscriber_households
WHERE bgid <> '-1'
GROUP BY sbsc_guid_key
HAVING count(*) < 2 * count(DISTINCT bgid)
