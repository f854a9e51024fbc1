-- uses: contributing_events
WITH logged AS (SELECT ad_evnt_key, count(DISTINCT syscode) AS zones FROM ad_airings GROUP BY ALL),
viewers AS (
    SELECT
        ad_evnt_key,
        nullif(sbsc_guid_key, -1) AS viewer,
        least(greatest(coalesce(max(impression_contribution), 0), 0), 1) AS seen
    FROM contributing_events
    GROUP BY ALL
),
tuned AS (
    SELECT ad_evnt_key, count(viewer) AS viewers, sum(seen) FILTER (viewer IS NOT NULL) AS seen
    FROM viewers
    GROUP BY ALL
)
SELECT
    ad_evnt_key,
    CASE
        WHEN logged.zones IS NULL THEN 'unlogged'
        WHEN tuned.viewers IS NULL THEN 'unwatched'
        ELSE 'measured'
    END AS status,
    coalesce(logged.zones, 0) AS zones,
    coalesce(tuned.viewers, 0) AS subscribers,
    coalesce(tuned.seen, 0) AS impressions
FROM logged
FULL JOIN tuned USING (ad_evnt_key)
WHERE ad_evnt_key IS NOT NULL
