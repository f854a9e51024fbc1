-- uses: billed_customers
SELECT *
FROM billed_customers
WHERE cust_nbr IN (SELECT cust_nbr FROM crm_records WHERE kind = 'request')
