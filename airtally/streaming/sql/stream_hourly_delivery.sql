-- uses: valid_impressions
WITH impressions AS (
    SELECT ad_evnt_key, advtsr_key, evnt_utc_ts, min(rcvd_ts) AS first_ts
    FROM valid_impressions
    WHERE ad_evnt_key IS NOT NULL AND advtsr_key IS NOT NULL AND evnt_utc_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    advtsr_key,
    date_trunc('hour', evnt_utc_ts) AS hour_start,
    count(*) AS impressions,
    count(*) FILTER (first_ts > evnt_utc_ts + INTERVAL 24 HOURS) AS late_impressions
FROM impressions
GROUP BY ALL
