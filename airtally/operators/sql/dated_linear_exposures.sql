-- Linear exposures of either client list and of any event date.
-- uses: contributing_events, listed_clients, subscriber_households
WITH households AS (SELECT * FROM subscriber_households WHERE product = 'LINEAR'),
spots AS (SELECT spot_key, cust_key, spot_ttl FROM ad_catalog WHERE kind = 'spot'),
markets AS (SELECT dma_cd_key, dma_cd FROM ref_dims WHERE kind = 'market'),
open_rows AS (SELECT * FROM ref_dims WHERE eff_end_dt = DATE '2099-12-31'),
stations AS (SELECT stn_key, stn_norm_nm FROM open_rows WHERE kind = 'station'),
airings AS (
    SELECT DISTINCT ad_evnt_key, ad_airings.stn_key, ad_evnt_start_dt, utc_offst_num
    FROM ad_airings
    JOIN open_rows USING (syscode)
    WHERE kind = 'zone'
)
SELECT DISTINCT
    list, ad_evnt_start_dt AS event_dt,
    ctrc_nbr AS campaign, product, 'CLASSIC' AS channel, client_name, client_id,
    coalesce(dma_cd, '-1') AS geography, bgid, coalesce(stn_norm_nm, '-1') AS station,
    ad_evnt_key AS spot_id, coalesce(spot_ttl, '-1') AS spot_name,
    coalesce(spot_lgth, -1)::BIGINT AS spot_length,
    ad_evnt_start_ts AS spot_start_ts_utc, utc_offst_num AS spot_local_utc_offset,
    ad_evnt_start_ts AS viewership_start_ts_utc, cust_key, impression_contribution
FROM contributing_events
JOIN households USING (sbsc_guid_key)
JOIN airings USING (ad_evnt_key, stn_key, ad_evnt_start_dt)
JOIN spots USING (spot_key, cust_key)
JOIN listed_clients USING (cust_key)
JOIN ad_orders USING (ord_nbr, regn_nm)
JOIN stations USING (stn_key)
JOIN markets USING (dma_cd_key)
