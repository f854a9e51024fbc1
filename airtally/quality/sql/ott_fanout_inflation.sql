-- uses: ott_exposures
SELECT
    client_id,
    sum(copies)::BIGINT AS row_cnt,
    count(*) AS views,
    count(*) FILTER (copies > 1) AS multiplied_views,
    max(copies) AS max_rows,
    avg(copies) AS inflation
FROM (
    SELECT * EXCLUDE (geography, spot_local_utc_offset), count(*) AS copies
    FROM ott_exposures
    GROUP BY ALL
)
GROUP BY ALL
