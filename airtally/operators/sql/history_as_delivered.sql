-- Every stored row in the partner's layout, with its load and process date.
SELECT
    ld_seq_nbr, process_dt,
    campaign, product, channel, client_name, client_id, geography, bgid, station,
    spot_id, spot_name, spot_length,
    strftime(spot_start_ts_utc::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS spot_start_ts,
    spot_local_utc_offset AS utc_offset,
    strftime(viewership_start_ts_utc::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS "timestamp",
    impression_contribution
FROM exposure_history
