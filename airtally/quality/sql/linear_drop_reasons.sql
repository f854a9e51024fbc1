-- uses: client_list_attribution, subscriber_households
WITH open_rows AS (SELECT * FROM ref_dims WHERE eff_end_dt = DATE '2099-12-31'),
orders AS (SELECT DISTINCT ord_nbr, regn_nm, true AS has_order FROM ad_orders),
spots AS (SELECT DISTINCT spot_key, cust_key, true AS has_spot FROM ad_catalog WHERE kind = 'spot'),
airings AS (
    SELECT
        ad_evnt_key, stn_key, ad_evnt_start_dt,
        count(*) FILTER (syscode IN (SELECT syscode FROM open_rows WHERE kind = 'zone')) AS zones
    FROM ad_airings
    GROUP BY ALL
),
classified AS (
    SELECT
        ad_evnt_start_dt,
        CASE
            WHEN coalesce(sbsc_guid_key, -1) = -1 THEN 'unknown_subscriber'
            WHEN (cust_key IN (SELECT cust_key FROM client_list_attribution)) IS NOT TRUE
                THEN 'not_client'
            WHEN has_order IS NULL THEN 'no_order'
            WHEN (stn_key IN (SELECT stn_key FROM open_rows WHERE kind = 'station')) IS NOT TRUE
                THEN 'no_station'
            WHEN has_spot IS NULL THEN 'no_spot'
            WHEN zones IS NULL THEN 'no_airing'
            WHEN zones = 0 THEN 'no_zone'
            WHEN (dma_cd_key IN (SELECT dma_cd_key FROM ref_dims WHERE kind = 'market')) IS NOT TRUE
                THEN 'no_market'
            WHEN sbsc_guid_key NOT IN (
                SELECT sbsc_guid_key FROM subscriber_households WHERE product = 'LINEAR'
            ) THEN 'no_household'
            ELSE 'kept'
        END AS reason
    FROM tuning_events
    LEFT JOIN orders USING (ord_nbr, regn_nm)
    LEFT JOIN spots USING (spot_key, cust_key)
    LEFT JOIN airings USING (ad_evnt_key, stn_key, ad_evnt_start_dt)
)
SELECT *, count(*) AS row_cnt FROM classified GROUP BY ALL
