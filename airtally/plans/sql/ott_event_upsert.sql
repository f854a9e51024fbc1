SELECT *, min(rcvd_ts) OVER (PARTITION BY ad_evnt_key) AS first_rcvd_ts
FROM ott_events
WHERE ad_evnt_key IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ad_evnt_key
    ORDER BY rcvd_ts DESC, sbsc_guid_key DESC, cmpgn_key DESC, advtsr_key DESC, crtv_key DESC,
        site_key DESC, site_sctn_key DESC, stn_key DESC, dma_key DESC, evnt_nm DESC,
        evnt_utc_ts DESC, evnt_utc_dt DESC, evnt_dur DESC, exclude_rec DESC
)
