-- Every customer with each of its open rows in the billing master.
SELECT
    customer.cust_key,
    master.cust_nm AS client_name,
    trim(master.cust_nbr, ' ') AS cust_nbr,
    master.src_regn_nm AS regn_nm,
    master.src_cd || '-' || left(trim(master.cust_nbr, ' '), 10) AS client_id
FROM customer_master AS master
JOIN ad_customers AS customer
  ON trim(customer.cust_nbr, ' ') = trim(master.cust_nbr, ' ')
 AND if(customer.regn_nm = 'STLOUIS', 'SAINTLOUIS', customer.regn_nm) = master.src_regn_nm
WHERE master.eff_end_dt = DATE '2099-12-31'
