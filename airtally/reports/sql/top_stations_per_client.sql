-- uses: newest_load
WITH stations AS (
    SELECT
        client_id, product, station,
        coalesce(sum(impression_contribution), 0) AS impressions,
        count(DISTINCT nullif(bgid, '-1')) AS households
    FROM newest_load
    WHERE client_id IS NOT NULL AND station <> '-1'
    GROUP BY ALL
)
SELECT
    client_id, product,
    (row_number() OVER (PARTITION BY client_id, product ORDER BY impressions DESC, station))::INT
        AS station_rank,
    station, impressions, households
FROM stations
QUALIFY station_rank <= 5
