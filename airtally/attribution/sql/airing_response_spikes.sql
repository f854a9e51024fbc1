-- uses: distinct_conversions
WITH airings AS (
    SELECT DISTINCT client_id, spot_id, spot_start_ts_utc FROM exposure_history
    WHERE product = 'LINEAR' AND client_id IS NOT NULL AND spot_id IS NOT NULL AND spot_start_ts_utc IS NOT NULL
),
nearby AS (
    SELECT a.*, c.conv_ts >= a.spot_start_ts_utc AS follows,
        count(*) FILTER (c.conv_ts >= a.spot_start_ts_utc) OVER (PARTITION BY a.client_id, c.bgid, c.conv_ts) AS claims
    FROM airings AS a
    LEFT JOIN distinct_conversions AS c
        ON c.client_id = a.client_id
        AND c.conv_ts >= a.spot_start_ts_utc - INTERVAL 60 MINUTE
        AND c.conv_ts < a.spot_start_ts_utc + INTERVAL 15 MINUTE
)
SELECT
    client_id, spot_id, spot_start_ts_utc,
    count(*) FILTER (follows) AS responses,
    count(*) FILTER (NOT follows) / 4 AS baseline,
    responses - baseline AS uplift,
    coalesce(sum(1 / claims) FILTER (follows), 0) AS shared_responses
FROM nearby
GROUP BY client_id, spot_id, spot_start_ts_utc
