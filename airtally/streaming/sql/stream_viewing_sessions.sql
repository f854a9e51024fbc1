-- uses: valid_impressions
WITH ads AS (
    SELECT DISTINCT sbsc_guid_key, evnt_utc_ts, crtv_key
    FROM valid_impressions
    WHERE evnt_utc_ts IS NOT NULL
),
marked AS (
    SELECT
        *,
        evnt_utc_ts - INTERVAL 30 MINUTES
            > lag(evnt_utc_ts) OVER (PARTITION BY sbsc_guid_key ORDER BY evnt_utc_ts) AS after_pause
    FROM ads
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY sbsc_guid_key ORDER BY evnt_utc_ts) AS pauses
    FROM marked
)
SELECT
    sbsc_guid_key,
    min(evnt_utc_ts) AS session_start,
    max(evnt_utc_ts) AS session_end,
    count(*) AS ads,
    count(DISTINCT crtv_key) AS creatives
FROM numbered
GROUP BY sbsc_guid_key, pauses
