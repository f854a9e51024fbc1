-- uses: subscriber_households
SELECT
    cust_key,
    bgid,
    count(DISTINCT ad_evnt_key) AS airings,
    min(ad_evnt_start_ts) AS first_ts,
    max(ad_evnt_start_ts) AS last_ts
FROM tuning_events
JOIN subscriber_households USING (sbsc_guid_key)
WHERE product = 'LINEAR' AND bgid <> '-1'
  AND cust_key IS NOT NULL AND ad_evnt_key IS NOT NULL AND ad_evnt_start_ts IS NOT NULL
GROUP BY ALL
