-- uses: advertiser_tokens, campaign_order_match, valid_impressions
WITH known_advertisers AS (
    SELECT advtsr_key
    FROM (SELECT advtsr_key, unnest([cust_nbr_eid, cust_nbr_anm]) AS cust_nbr FROM advertiser_tokens)
    SEMI JOIN ad_customers USING (cust_nbr)
),
matched AS (SELECT cmpgn_key, count(DISTINCT cust_key) AS size FROM campaign_order_match GROUP BY ALL),
played AS (SELECT cmpgn_key, count(DISTINCT ad_evnt_key) AS size FROM valid_impressions GROUP BY ALL)
SELECT
    cmpgn_key,
    CASE
        WHEN (advtsr_key IN (SELECT advtsr_key FROM advertiser_tokens)) IS NOT TRUE
            THEN 'no_advertiser'
        WHEN (cmpgn_start_ts::DATE <= cmpgn_end_ts::DATE) IS NOT TRUE THEN 'bad_dates'
        WHEN (advtsr_key IN (FROM known_advertisers)) IS NOT TRUE THEN 'no_customer'
        WHEN matched.size IS NULL THEN 'no_contract'
        WHEN matched.size > 1 THEN 'ambiguous'
        ELSE 'matched'
    END AS status,
    coalesce(matched.size, 0) AS customers,
    coalesce(played.size, 0) AS impressions
FROM ott_campaigns
LEFT JOIN matched USING (cmpgn_key)
LEFT JOIN played USING (cmpgn_key)
