-- uses: valid_impressions
WITH impressions AS (
    SELECT DISTINCT cmpgn_key, ad_evnt_key, evnt_utc_dt
    FROM valid_impressions
    WHERE ad_evnt_key IS NOT NULL
),
placed AS (
    SELECT
        cmpgn_key,
        evnt_utc_dt < cmpgn_start_ts::DATE AS early,
        evnt_utc_dt > cmpgn_end_ts::DATE AS late,
        if(early OR late, NULL, evnt_utc_dt) AS active_dt,
        active_dt - lag(active_dt) OVER (PARTITION BY cmpgn_key ORDER BY active_dt) - 1 AS pause
    FROM ott_campaigns
    LEFT JOIN impressions USING (cmpgn_key)
    WHERE cmpgn_start_ts::DATE <= cmpgn_end_ts::DATE
)
SELECT
    cmpgn_key,
    count(*) FILTER (early) AS before_flight,
    count(active_dt) AS in_flight,
    count(*) FILTER (late) AS after_flight,
    count(DISTINCT active_dt) AS active_days,
    greatest(max(pause), 0)::INT AS longest_pause
FROM placed
GROUP BY ALL
