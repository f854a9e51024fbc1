-- uses: valid_impressions
WITH addresses AS (SELECT * FROM subscriber_records WHERE kind = 'address' AND zip_key IS NOT NULL)
SELECT
    ad_evnt_key, sbsc_guid_key, evnt_utc_dt,
    first(zip_key ORDER BY eff_start_dt DESC, zip_key DESC)
        FILTER (evnt_utc_dt BETWEEN eff_start_dt AND eff_end_dt) AS zip_then,
    first(zip_key ORDER BY eff_start_dt DESC, zip_key DESC)
        FILTER (eff_end_dt = DATE '2099-12-31') AS zip_now,
    zip_then <> zip_now AS moved
FROM valid_impressions
LEFT JOIN addresses USING (sbsc_guid_key)
WHERE ad_evnt_key IS NOT NULL AND evnt_utc_dt IS NOT NULL
GROUP BY ad_evnt_key, sbsc_guid_key, evnt_utc_dt
