-- uses: advertiser_customer
WITH unresolved AS (
    SELECT DISTINCT advtsr_key, advtsr_nm, lower(regexp_replace(advtsr_nm, '[^A-Za-z]', '', 'g')) AS typed
    FROM advertiser_customer
    WHERE cust_nbr IS NULL AND advtsr_key IS NOT NULL AND advtsr_nm IS NOT NULL
),
customers AS (
    SELECT cust_key, lower(regexp_replace(cust_nm, '[^A-Za-z]', '', 'g')) AS booked FROM ad_customers
)
SELECT advtsr_key, advtsr_nm, cust_key, levenshtein(typed, booked)::INT AS distance
FROM unresolved
LEFT JOIN customers ON typed <> '' AND booked <> '' AND levenshtein(typed, booked) <= 2
QUALIFY 1 = row_number() OVER (PARTITION BY advtsr_key, advtsr_nm ORDER BY distance, cust_key)
