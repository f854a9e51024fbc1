SELECT
    tuned.ad_evnt_key, sbsc_guid_key, tuned.rcvd_ts AS tuning_rcvd_ts,
    syscode, aired.rcvd_ts AS airing_rcvd_ts
FROM tuning_events AS tuned
LEFT JOIN ad_airings AS aired
  ON aired.ad_evnt_key = tuned.ad_evnt_key
 AND aired.stn_key = tuned.stn_key
 AND aired.ad_evnt_start_dt = tuned.ad_evnt_start_dt
 AND aired.rcvd_ts BETWEEN tuned.rcvd_ts - INTERVAL 72 HOURS AND tuned.rcvd_ts + INTERVAL 72 HOURS
