-- uses: distinct_exposures
WITH seen AS (
    SELECT DISTINCT client_id, bgid, seen_ts::DATE AS seen_dt
    FROM distinct_exposures
    WHERE seen_ts IS NOT NULL
)
SELECT
    client_id,
    view_dt,
    count(DISTINCT bgid) FILTER (seen_dt = view_dt) AS households,
    count(DISTINCT bgid) - count(DISTINCT bgid) FILTER (seen_dt < view_dt) AS new_households,
    count(DISTINCT bgid) AS cumulative_households,
    count(DISTINCT bgid) FILTER (seen_dt >= view_dt - 6) AS households_7d
FROM (SELECT DISTINCT client_id, seen_dt AS view_dt FROM seen)
JOIN seen USING (client_id)
WHERE seen_dt <= view_dt
GROUP BY ALL
