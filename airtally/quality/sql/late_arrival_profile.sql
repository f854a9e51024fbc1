-- uses: first_arrivals
SELECT DISTINCT
    source,
    (first_ts::DATE - event_dt)::INT AS lag_days,
    count(*) OVER (PARTITION BY source, lag_days) AS row_cnt,
    cume_dist() OVER (PARTITION BY source ORDER BY lag_days) AS arrived_share
FROM first_arrivals
WHERE event_dt IS NOT NULL
