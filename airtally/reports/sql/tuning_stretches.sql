-- Usable tuning events with the list of the seconds into the spot that they cover.
SELECT
    ad_evnt_key, sbsc_guid_key, spot_key, spot_lgth,
    floor(epoch(ad_evnt_start_ts))::BIGINT AS airing_start,
    range(
        greatest(floor(epoch(ad_tuning_evnt_start_ts))::BIGINT - airing_start, 0),
        least(floor(epoch(ad_tuning_evnt_end_ts))::BIGINT - airing_start, spot_lgth)
    ) AS covered
FROM tuning_events
WHERE sbsc_guid_key <> -1 AND spot_lgth > 0 AND ad_evnt_key IS NOT NULL
  AND list_count([ad_evnt_start_ts, ad_tuning_evnt_start_ts, ad_tuning_evnt_end_ts]) = 3
