-- uses: distinct_exposures
WITH counted AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY client_id, bgid
            ORDER BY epoch_us(seen_ts)
            RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
        ) AS in_day
    FROM distinct_exposures
    WHERE seen_ts IS NOT NULL
)
SELECT client_id, bgid, max(in_day) AS peak, count(*) AS over_cap, min(seen_ts) AS first_breach_ts
FROM counted
WHERE in_day > 3
GROUP BY ALL
