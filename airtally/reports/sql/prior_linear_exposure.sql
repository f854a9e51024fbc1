-- uses: distinct_exposures
SELECT
    streamed.client_id, streamed.campaign, streamed.bgid, streamed.spot_id,
    streamed.seen_ts AS viewership_start_ts_utc,
    aired.seen_ts AS linear_ts,
    aired.spot_id AS linear_spot_id,
    (epoch_us(streamed.seen_ts) - epoch_us(aired.seen_ts)) // 1000000 AS gap_seconds
FROM (SELECT * FROM distinct_exposures WHERE product = 'STREAMING_TV') AS streamed
LEFT JOIN (SELECT * FROM distinct_exposures WHERE product = 'LINEAR') AS aired
  ON aired.client_id = streamed.client_id AND aired.bgid = streamed.bgid
 AND aired.seen_ts BETWEEN streamed.seen_ts - INTERVAL 168 HOURS AND streamed.seen_ts
WHERE streamed.seen_ts IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY streamed ORDER BY aired.seen_ts DESC, aired.spot_id DESC)
