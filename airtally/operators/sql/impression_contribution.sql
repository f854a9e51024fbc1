-- uses: contributing_events
SELECT ad_evnt_key, sbsc_guid_key, spot_lgth, tuned_seconds, impression_contribution
FROM contributing_events
