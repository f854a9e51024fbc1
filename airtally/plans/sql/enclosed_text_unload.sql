-- uses: latest_load_delivery
WITH enclosed AS (
    SELECT
        '"' || replace(COLUMNS(* EXCLUDE (spot_id, spot_length, utc_offset, impression_contribution)), '"', '""') || '"',
        COLUMNS(['spot_id', 'spot_length', 'utc_offset', 'impression_contribution'])::VARCHAR
    FROM latest_load_delivery
)
SELECT concat_ws(
    ',', campaign, product, channel, client_name, client_id, geography, bgid, station, spot_id, spot_name,
    spot_length, spot_start_ts, utc_offset, "timestamp", impression_contribution
) AS record
FROM (SELECT coalesce(COLUMNS(*), '') FROM enclosed)
