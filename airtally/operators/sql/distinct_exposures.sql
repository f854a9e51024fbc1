-- Each exposure of a known client and household once, over all loads.
SELECT DISTINCT product, client_id, campaign, bgid, spot_id, viewership_start_ts_utc AS seen_ts
FROM exposure_history
WHERE bgid <> '-1' AND client_id IS NOT NULL
