-- uses: attributed_accounts
WITH RECURSIVE ties AS (
    SELECT DISTINCT trim(trfc_id, ' ') AS number, acct_id
    FROM crm_records
    WHERE kind = 'traffic' AND current_flg = 'Y' AND trfc_typ = 'Account'
      AND acct_id IS NOT NULL AND number <> ''
),
relatives (cust_nbr, number) AS (
    SELECT number, number FROM ties
    UNION
    SELECT cust_nbr, sibling.number
    FROM relatives
    JOIN ties AS own USING (number)
    JOIN ties AS sibling USING (acct_id)
),
tags AS (SELECT DISTINCT trim(trfc_id, ' ') AS number, true AS has_tag FROM attributed_accounts)
SELECT
    cust_nbr,
    min(number) AS family_nbr,
    count(DISTINCT number) AS numbers,
    count(DISTINCT acct_id) AS accounts,
    count(has_tag) FILTER (number = cust_nbr) > 0 AS tagged,
    count(has_tag) > 0 AS family_tagged
FROM relatives
JOIN ties USING (number)
LEFT JOIN tags USING (number)
GROUP BY ALL
