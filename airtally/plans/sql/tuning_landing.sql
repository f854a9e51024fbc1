WITH classified AS (
    SELECT
        ad_evnt_start_dt,
        rcvd_ts,
        CASE
            WHEN list_count([ad_evnt_key, cust_key, ord_nbr, stn_key, spot_key, dma_cd_key]) < 6
                OR regn_nm IS NULL THEN 'no_key'
            WHEN coalesce(sbsc_guid_key, -1) = -1 THEN 'unknown_subscriber'
            WHEN list_count([ad_evnt_start_ts, ad_tuning_evnt_start_ts, ad_tuning_evnt_end_ts]) < 3
                OR ad_evnt_start_dt IS NULL THEN 'no_time'
            WHEN coalesce(spot_lgth, 0) < 1 THEN 'bad_length'
            WHEN ad_tuning_evnt_end_ts < ad_tuning_evnt_start_ts THEN 'reversed'
            WHEN row_number() OVER arrivals = 1 THEN 'accepted'
            ELSE 'repeat'
        END AS status
    FROM tuning_events
    WINDOW arrivals AS (
        PARTITION BY ad_evnt_key, sbsc_guid_key, cust_key, ord_nbr, regn_nm, stn_key, spot_key,
            dma_cd_key, spot_lgth, ad_evnt_start_dt, ad_evnt_start_ts, ad_tuning_evnt_start_ts,
            ad_tuning_evnt_end_ts
        ORDER BY rcvd_ts
    )
)
SELECT ad_evnt_start_dt, status, count(*) AS row_cnt, max(rcvd_ts) AS last_rcvd_ts
FROM classified
GROUP BY ALL
