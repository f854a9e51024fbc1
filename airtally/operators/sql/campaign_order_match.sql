-- uses: advertiser_tokens
WITH numbers AS (
    SELECT advtsr_key, unnest([cust_nbr_eid, cust_nbr_anm]) AS cust_nbr FROM advertiser_tokens
)
SELECT DISTINCT
    cmpgn_key, cust_key, ord_nbr, ctrc_nbr, cmpgn_id, cust_id, regn_nm,
    cmpgn_start_ts::DATE AS strt_dt,
    cmpgn_end_ts::DATE AS end_dt
FROM ott_campaigns
JOIN numbers USING (advtsr_key)
JOIN ad_customers USING (cust_nbr)
JOIN ad_orders USING (cust_id, regn_nm)
WHERE strt_dt <= end_dt
  AND list_bool_or([text LIKE '%' || ctrc_nbr || '%' FOR text IN [cmpgn_nbr, cmpgn_nm]])
