WITH changes AS (
    SELECT sbsc_guid_key, eff_start_dt, max(zip_key) AS zip_key
    FROM subscriber_records
    WHERE kind = 'address' AND sbsc_guid_key <> -1
      AND zip_key IS NOT NULL AND eff_start_dt IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT *
    FROM changes
    QUALIFY zip_key IS DISTINCT FROM
        lag(zip_key) OVER (PARTITION BY sbsc_guid_key ORDER BY eff_start_dt)
)
SELECT
    sbsc_guid_key,
    eff_start_dt,
    lead(eff_start_dt - 1, 1, DATE '2099-12-31')
        OVER (PARTITION BY sbsc_guid_key ORDER BY eff_start_dt) AS eff_end_dt,
    zip_key
FROM moves
