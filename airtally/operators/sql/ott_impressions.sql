-- uses: valid_impressions, default_runs
SELECT DISTINCT
    ad_evnt_key, site_key, sbsc_guid_key, stn_key, dma_key, evnt_utc_ts, evnt_dur, crtv_key,
    site_sctn_key, advtsr_key, cmpgn_key
FROM valid_impressions
JOIN default_runs ON run = 'weekly' AND evnt_utc_dt BETWEEN window_start AND window_end
