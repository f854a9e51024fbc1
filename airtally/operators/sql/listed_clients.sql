-- uses: client_list_attribution, client_list_requested
SELECT 'tagged' AS list, cust_key, client_name, client_id FROM client_list_attribution
UNION
SELECT 'requested', cust_key, client_name, client_id FROM client_list_requested
