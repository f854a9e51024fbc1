-- uses: linear_exposures, ott_exposures
WITH texts AS (
    SELECT product, [campaign, client_id, station] AS originals FROM linear_exposures
    UNION ALL
    SELECT product, [campaign::VARCHAR, client_id, station] FROM ott_exposures
),
cells AS (
    SELECT product, column_name, original, left(original, 50) AS stored
    FROM (
        SELECT product, unnest(['campaign', 'client_id', 'station']) AS column_name, unnest(originals) AS original
        FROM texts
    )
    UNION ALL
    SELECT
        product, 'spot_id', spot_id,
        if(regexp_full_match(spot_id, '[0-9]{1,38}'), spot_id, NULL)::DECIMAL(38, 0)::VARCHAR
    FROM ott_exposures
)
SELECT *, count(*) AS row_cnt FROM cells WHERE original IS DISTINCT FROM stored GROUP BY ALL
