-- uses: distinct_exposures
SELECT
    client_id, product, campaign,
    count(*) AS exposures,
    count(DISTINCT bgid) AS households,
    count(DISTINCT bgid) FILTER (frequency >= 3) AS households_3plus,
    exposures / households AS avg_frequency,
    min(seen_ts) AS first_ts,
    max(seen_ts) AS last_ts
FROM (
    SELECT *, count(*) OVER (PARTITION BY client_id, product, campaign, bgid) AS frequency
    FROM distinct_exposures
)
GROUP BY client_id, product, campaign
