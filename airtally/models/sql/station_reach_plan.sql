WITH RECURSIVE viewers AS (
    SELECT dma_cd_key, sbsc_guid_key, list(DISTINCT stn_key) AS stations
    FROM tuning_events
    WHERE dma_cd_key <> -1 AND stn_key <> -1 AND sbsc_guid_key <> -1
    GROUP BY ALL
),
picks (dma_cd_key, pick, chosen, added, reached) AS (
    SELECT DISTINCT dma_cd_key, 0, []::BIGINT[], 0::BIGINT, 0::BIGINT FROM viewers
    UNION ALL
    SELECT dma_cd_key, pick + 1, list_append(chosen, station), count(*), reached + count(*)
    FROM (
        SELECT picks.*, unnest(stations) AS station
        FROM picks
        JOIN viewers USING (dma_cd_key)
        WHERE pick < 8 AND NOT list_has_any(stations, chosen)
    )
    GROUP BY dma_cd_key, pick, chosen, reached, station
    QUALIFY 1 = row_number() OVER (PARTITION BY dma_cd_key ORDER BY count(*) DESC, station)
)
SELECT dma_cd_key, pick, chosen[-1] AS stn_key, added, reached FROM picks WHERE pick > 0
