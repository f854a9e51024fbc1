WITH RECURSIVE records AS (
    SELECT DISTINCT
        list_distinct(['s' || nullif(sbsc_guid_key, -1), 'a' || sia_id, 'h' || household]) AS ids
    FROM (
        SELECT *, if(kind = 'xref', nullif(bgid, '-1'), NULL) AS household FROM subscriber_records
    )
    WHERE kind IN ('crosswalk', 'xref')
),
ties AS (SELECT DISTINCT id, unnest(ids) AS next_id FROM (SELECT unnest(ids) AS id, ids FROM records)),
reached (origin, id) AS (
    SELECT id, id FROM ties WHERE id LIKE 's%'
    UNION
    SELECT origin, next_id FROM reached JOIN ties USING (id)
)
SELECT
    substr(origin, 2)::BIGINT AS sbsc_guid_key,
    min(if(id LIKE 's%', substr(id, 2), NULL)::BIGINT) AS cluster_key,
    count(*) FILTER (id LIKE 's%') AS subscribers,
    count(*) FILTER (id LIKE 'h%') AS households
FROM reached
GROUP BY origin
