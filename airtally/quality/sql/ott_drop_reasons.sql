-- uses: client_list_attribution, campaign_order_match, subscriber_households, subscriber_geo_offset
WITH classified AS (
    SELECT
        evnt_utc_dt,
        CASE
            WHEN evnt_nm IS DISTINCT FROM 'defaultImpression' THEN 'not_impression'
            WHEN exclude_rec IS DISTINCT FROM 0 THEN 'excluded'
            WHEN coalesce(sbsc_guid_key, -1) = -1 THEN 'unknown_subscriber'
            WHEN (cmpgn_key IN (SELECT cmpgn_key FROM campaign_order_match)) IS NOT TRUE
                THEN 'no_order'
            WHEN cmpgn_key NOT IN (
                SELECT cmpgn_key FROM campaign_order_match JOIN client_list_attribution USING (cust_key)
            ) THEN 'not_client'
            WHEN sbsc_guid_key NOT IN (
                SELECT sbsc_guid_key FROM subscriber_households WHERE product = 'STREAMING_TV'
            ) THEN 'no_household'
            WHEN sbsc_guid_key NOT IN (SELECT sbsc_guid_key FROM subscriber_geo_offset)
                THEN 'no_geography'
            WHEN (nullif(site_sctn_key, -1) IN (
                SELECT site_sctn_key FROM ref_dims WHERE kind = 'section' AND active_ind = 1
            )) IS NOT TRUE THEN 'no_section'
            WHEN (crtv_key IN (SELECT crtv_key FROM ad_catalog WHERE kind = 'creative')) IS NOT TRUE
                THEN 'no_creative'
            WHEN (site_key IN (SELECT site_key FROM ref_dims WHERE kind = 'site')) IS NOT TRUE
                THEN 'no_site'
            ELSE 'kept'
        END AS reason
    FROM ott_events
)
SELECT *, count(*) AS row_cnt FROM classified GROUP BY ALL
