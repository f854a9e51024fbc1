-- uses: billed_customers, attributed_accounts
SELECT billed_customers.*
FROM billed_customers
JOIN attributed_accounts ON trim(trfc_id, ' ') = cust_nbr
