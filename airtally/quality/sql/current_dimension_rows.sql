WITH versions AS (
    SELECT 'master' AS kind, src_regn_nm || ':' || trim(cust_nbr, ' ') AS master_key, eff_end_dt
    FROM customer_master
    UNION ALL BY NAME
    SELECT * FROM ref_dims
    UNION ALL BY NAME
    SELECT * FROM subscriber_records
)
SELECT
    kind AS source,
    CASE kind
        WHEN 'master' THEN master_key
        WHEN 'station' THEN stn_key::VARCHAR
        WHEN 'zone' THEN syscode::VARCHAR
        WHEN 'zip_market' THEN zip_key::VARCHAR
        WHEN 'zip_zone' THEN zip_key::VARCHAR
        WHEN 'section' THEN site_sctn_key::VARCHAR
        WHEN 'address' THEN sbsc_guid_key::VARCHAR
        WHEN 'xref' THEN sia_id
    END AS member,
    count(*) AS row_cnt,
    count(*) FILTER (
        CASE kind
            WHEN 'section' THEN active_ind = 1
            WHEN 'xref' THEN curr_flg = 'Y'
            ELSE eff_end_dt = DATE '2099-12-31'
        END
    ) AS current_cnt
FROM versions
WHERE member IS NOT NULL
GROUP BY ALL
