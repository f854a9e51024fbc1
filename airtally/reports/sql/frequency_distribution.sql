-- uses: distinct_exposures
WITH per_household AS (SELECT client_id, bgid, count(*) AS frequency FROM distinct_exposures GROUP BY ALL),
per_frequency AS (SELECT client_id, frequency, count(*) AS households FROM per_household GROUP BY ALL)
SELECT
    *,
    (sum(households) OVER (PARTITION BY client_id ORDER BY frequency DESC))::BIGINT
        AS households_at_least,
    frequency * households / sum(frequency * households) OVER (PARTITION BY client_id)
        AS exposure_share
FROM per_frequency
