WITH stripped AS (
    SELECT DISTINCT
        advtsr_key, advtsr_id, advtsr_xtrn_id, advtsr_nm,
        regexp_replace(advtsr_xtrn_id, '^[^0-9a-zA-Z]|[^0-9a-zA-Z]$', '', 'g') AS bare_id,
        regexp_replace(advtsr_nm, '^[^0-9a-zA-Z]|[^0-9a-zA-Z]&', '', 'g') AS bare_name
    FROM ad_catalog
    WHERE kind = 'advertiser'
)
SELECT
    * EXCLUDE (bare_id, bare_name),
    nullif(regexp_extract(bare_id, '[^ _-]+$'), '') AS cust_nbr_eid,
    nullif(regexp_extract(bare_name, '[^ _-]+&'), '') AS cust_nbr_anm
FROM stripped
