-- uses: advertiser_tokens
WITH known AS (SELECT trim(cust_nbr, ' ') FROM ad_customers)
SELECT DISTINCT
    advtsr_key, advtsr_id, advtsr_nm, cust_nbr_eid, cust_nbr_anm,
    CASE
        WHEN cust_nbr_eid IN (FROM known) THEN cust_nbr_eid
        WHEN cust_nbr_anm IN (FROM known) THEN cust_nbr_anm
    END AS cust_nbr
FROM advertiser_tokens
