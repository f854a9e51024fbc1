-- uses: attributed_accounts, billed_customers
WITH listed AS (
    SELECT 'tagged' AS list, trim(trfc_id, ' ') AS cust_nbr FROM attributed_accounts
    UNION
    SELECT 'requested', cust_nbr FROM crm_records WHERE kind = 'request'
)
SELECT
    *,
    CASE
        WHEN cust_nbr <> trim(cust_nbr, ' ') THEN 'padded'
        WHEN cust_nbr IN (SELECT cust_nbr FROM billed_customers WHERE client_id IS NOT NULL) THEN 'client'
        WHEN cust_nbr IN (SELECT cust_nbr FROM billed_customers) THEN 'no_region_code'
        WHEN (cust_nbr IN (SELECT trim(cust_nbr, ' ') FROM ad_customers)) IS NOT TRUE THEN 'no_customer'
        WHEN cust_nbr IN (
            SELECT trim(cust_nbr, ' ') FROM customer_master WHERE eff_end_dt = DATE '2099-12-31'
        ) THEN 'other_region'
        ELSE 'no_open_master'
    END AS status
FROM listed
