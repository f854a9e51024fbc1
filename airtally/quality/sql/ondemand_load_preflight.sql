-- uses: client_list_requested, history_cutoff
WITH fates AS (
    SELECT CASE
        WHEN ld_seq_nbr = 97 THEN 'replaced_rows'
        WHEN process_dt IN (SELECT process_dt FROM history_cutoff) THEN 'expired_rows'
        ELSE 'kept_rows'
    END AS fate
    FROM exposure_history
)
SELECT 'client_rows' AS item, count(*)::VARCHAR AS value FROM client_list_requested
UNION VALUES ('window_start', '2024-01-03'), ('window_end', '2024-01-23')
UNION SELECT 'expiring_date', process_dt::VARCHAR FROM history_cutoff
UNION SELECT item, count(fate)::VARCHAR
FROM unnest(['replaced_rows', 'expired_rows', 'kept_rows']) AS items (item)
LEFT JOIN fates ON fate = item
GROUP BY item
