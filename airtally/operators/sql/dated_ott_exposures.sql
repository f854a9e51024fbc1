-- Streaming-TV exposures of either client list and of any event date.
-- uses: valid_impressions, listed_clients, campaign_order_match
-- uses: subscriber_households, subscriber_geo_offset
WITH client_campaigns AS (
    SELECT DISTINCT list, cmpgn_key, cmpgn_id, client_name, client_id
    FROM campaign_order_match
    JOIN listed_clients USING (cust_key)
),
viewers AS (
    SELECT *
    FROM subscriber_households
    JOIN subscriber_geo_offset USING (sbsc_guid_key)
    WHERE product = 'STREAMING_TV'
),
creatives AS (SELECT crtv_key, crtv_id, crtv_nm FROM ad_catalog WHERE kind = 'creative'),
apps AS (SELECT site_key, site_nm FROM ref_dims WHERE kind = 'site'),
devices AS (
    SELECT site_sctn_key, parsed_dvic_nm
    FROM ref_dims
    WHERE kind = 'section' AND active_ind = 1 AND site_sctn_key <> -1
)
SELECT DISTINCT
    list, evnt_utc_dt AS event_dt,
    cmpgn_id AS campaign, product, coalesce(site_nm, '-1') AS channel, client_name, client_id,
    geography, bgid, coalesce(parsed_dvic_nm, '-1') AS station,
    crtv_id AS spot_id, coalesce(crtv_nm, '-1') AS spot_name,
    coalesce(evnt_dur, -1)::BIGINT AS spot_length,
    TIMESTAMPTZ '1969-12-31 23:59:59+00' AS spot_start_ts_utc,
    utc_offset AS spot_local_utc_offset, evnt_utc_ts AS viewership_start_ts_utc
FROM valid_impressions
JOIN client_campaigns USING (cmpgn_key)
JOIN viewers USING (sbsc_guid_key)
JOIN creatives USING (crtv_key)
JOIN apps USING (site_key)
JOIN devices USING (site_sctn_key)
