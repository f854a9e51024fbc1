-- uses: first_arrivals, reporting_windows
WITH loads AS (
    SELECT event_dt, min(run_dt) + INTERVAL 6 HOURS AS earliest, max(run_dt) + INTERVAL 6 HOURS AS latest
    FROM (SELECT DISTINCT event_dt FROM first_arrivals)
    JOIN reporting_windows ON event_dt BETWEEN window_start AND window_end
    WHERE dayname(run_dt) = 'Wednesday'
    GROUP BY event_dt
)
SELECT
    source,
    event_dt,
    count(*) FILTER (first_ts <= earliest) AS first_load,
    count(*) FILTER (first_ts > earliest AND first_ts <= latest) AS later_load,
    count(*) FILTER (first_ts > latest OR latest IS NULL) AS missed
FROM first_arrivals
LEFT JOIN loads USING (event_dt)
WHERE event_dt IS NOT NULL
GROUP BY ALL
