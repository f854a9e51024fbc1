-- uses: extract_rows_by_run
WITH loaded AS (
    SELECT * FROM exposure_history
    QUALIFY ld_seq_nbr IS DISTINCT FROM 101
        AND dense_rank() OVER (ORDER BY process_dt DESC NULLS FIRST) < 5
    UNION ALL
    SELECT * EXCLUDE (run) FROM extract_rows_by_run WHERE run = 'requested delivery'
)
SELECT
    campaign, product, channel, client_name, client_id, geography, bgid, station,
    spot_id, spot_name, spot_length,
    strftime(spot_start_ts_utc::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS spot_start_ts,
    spot_local_utc_offset AS utc_offset,
    strftime(viewership_start_ts_utc::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS "timestamp",
    impression_contribution
FROM loaded
QUALIFY ld_seq_nbr = max(ld_seq_nbr) OVER ()
