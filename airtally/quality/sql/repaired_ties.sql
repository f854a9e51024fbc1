-- Campaigns with the contracts that they name, under the mended matching rule.
WITH texts AS (
    SELECT advtsr_key, unnest([advtsr_xtrn_id, advtsr_nm]) AS text
    FROM ad_catalog
    WHERE kind = 'advertiser'
),
numbers AS (
    SELECT
        advtsr_key,
        regexp_replace(text, '^[^0-9a-zA-Z]|[^0-9a-zA-Z]$', '', 'g') AS bare,
        nullif(regexp_extract(bare, '[^ _-]+$'), '') AS number
    FROM texts
)
SELECT DISTINCT cmpgn_key, cust_key, ctrc_nbr
FROM ott_campaigns
JOIN numbers USING (advtsr_key)
JOIN ad_customers ON trim(cust_nbr, ' ') = number
JOIN ad_orders USING (cust_id, regn_nm)
WHERE cmpgn_start_ts::DATE <= cmpgn_end_ts::DATE
  AND ctrc_nbr <> ''
  AND (contains(cmpgn_nbr, ctrc_nbr) OR contains(cmpgn_nm, ctrc_nbr))
