-- Every tuning event with the seconds tuned and the share of the spot.
SELECT
    *,
    (floor(epoch(ad_tuning_evnt_end_ts)) - floor(epoch(ad_tuning_evnt_start_ts)))::BIGINT
        AS tuned_seconds,
    (round(tuned_seconds * 1000000 / nullif(spot_lgth, 0))::BIGINT * 0.000001)::DECIMAL(38, 6)
        AS impression_contribution
FROM tuning_events
