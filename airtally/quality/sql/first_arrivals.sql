-- Each distinct row of the three event tables with its event date and its first arrival.
WITH tuning AS (SELECT * EXCLUDE (rcvd_ts), min(rcvd_ts) AS first_ts FROM tuning_events GROUP BY ALL),
airings AS (SELECT * EXCLUDE (rcvd_ts), min(rcvd_ts) AS first_ts FROM ad_airings GROUP BY ALL),
beacons AS (SELECT * EXCLUDE (rcvd_ts), min(rcvd_ts) AS first_ts FROM ott_events GROUP BY ALL)
SELECT 'tuning_events' AS source, ad_evnt_start_dt AS event_dt, first_ts FROM tuning
UNION ALL
SELECT 'ad_airings', ad_evnt_start_dt, first_ts FROM airings
UNION ALL
SELECT 'ott_events', evnt_utc_dt, first_ts FROM beacons
