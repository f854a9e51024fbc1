-- uses: linear_exposures_by_run, ott_exposures_by_run, default_runs
WITH exposures AS (
    SELECT * EXCLUDE (cust_key) REPLACE (spot_id::DECIMAL(38, 0) AS spot_id)
    FROM linear_exposures_by_run
    UNION ALL BY NAME
    SELECT
        * REPLACE (
            campaign::VARCHAR AS campaign,
            if(regexp_full_match(spot_id, '[0-9]{1,38}'), spot_id, NULL)::DECIMAL(38, 0) AS spot_id
        ),
        1::DECIMAL(38, 6) AS impression_contribution
    FROM ott_exposures_by_run
)
SELECT
    run, left(campaign, 50) AS campaign, product, channel, client_name,
    left(client_id, 50) AS client_id, geography, bgid, left(station, 50) AS station,
    spot_id, spot_name, spot_length, spot_start_ts_utc, spot_local_utc_offset,
    viewership_start_ts_utc, ld_seq_nbr::BIGINT AS ld_seq_nbr, run_dt AS process_dt,
    (run_dt + to_hours(hour_of_day))::TIMESTAMPTZ AS load_ts, impression_contribution
FROM exposures
JOIN default_runs USING (run)
