-- Each streaming-TV play with the follow-up beacons that belong to it.
WITH beacons AS (
    SELECT DISTINCT sbsc_guid_key, cmpgn_key, crtv_key, evnt_utc_ts, evnt_nm
    FROM ott_events
    WHERE exclude_rec = 0 AND sbsc_guid_key <> -1
      AND cmpgn_key IS NOT NULL AND crtv_key IS NOT NULL AND evnt_utc_ts IS NOT NULL
),
starts AS (SELECT * FROM beacons WHERE evnt_nm = 'defaultImpression')
SELECT
    sbsc_guid_key, cmpgn_key, crtv_key, starts.evnt_utc_ts,
    bool_or(beacons.evnt_nm = 'midPoint') AS reached_midpoint,
    bool_or(beacons.evnt_nm = 'complete') AS completed,
    bool_or(beacons.evnt_nm = 'click') AS was_clicked
FROM beacons
ASOF JOIN starts USING (sbsc_guid_key, cmpgn_key, crtv_key, evnt_utc_ts)
WHERE beacons.evnt_utc_ts <= starts.evnt_utc_ts + INTERVAL 300 SECONDS
GROUP BY ALL
