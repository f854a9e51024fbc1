-- uses: campaign_order_match, repaired_ties
SELECT
    cmpgn_key,
    cust_key,
    CASE WHEN present IS NULL THEN 'gained' WHEN repaired IS NULL THEN 'lost' ELSE 'same' END AS change
FROM (SELECT DISTINCT cmpgn_key, cust_key, true AS present FROM campaign_order_match)
FULL JOIN (SELECT DISTINCT cmpgn_key, cust_key, true AS repaired FROM repaired_ties)
    USING (cmpgn_key, cust_key)
