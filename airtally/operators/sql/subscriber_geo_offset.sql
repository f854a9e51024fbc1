WITH open_rows AS (SELECT * FROM ref_dims WHERE eff_end_dt = DATE '2099-12-31'),
zip_geography AS (
    SELECT link.zip_key, coalesce(market.dma_cd, '-1') AS geography
    FROM open_rows AS link
    JOIN ref_dims AS market USING (dma_cd_key)
    WHERE link.kind = 'zip_market' AND market.kind = 'market'
),
zip_offset AS (
    SELECT link.zip_key, ad_zone.utc_offst_num AS utc_offset
    FROM open_rows AS link
    JOIN open_rows AS ad_zone USING (syscode_key)
    WHERE link.kind = 'zip_zone' AND ad_zone.kind = 'zone' AND ad_zone.inact_ind <> 1
)
SELECT DISTINCT sbsc_guid_key, geography, utc_offset
FROM subscriber_records
JOIN zip_geography USING (zip_key)
JOIN zip_offset USING (zip_key)
WHERE kind = 'address' AND eff_end_dt = DATE '2099-12-31'
  AND sbsc_guid_key IS NOT NULL AND utc_offset IS NOT NULL
