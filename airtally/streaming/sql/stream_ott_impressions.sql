-- uses: valid_impressions
SELECT DISTINCT
    ad_evnt_key, site_key, sbsc_guid_key, stn_key, dma_key, evnt_utc_ts, evnt_dur, crtv_key,
    site_sctn_key, advtsr_key, cmpgn_key
FROM valid_impressions
