-- uses: client_list_attribution, reporting_windows, history_cutoff
WITH covered AS (SELECT * FROM reporting_windows WHERE run_dt = DATE '2024-01-24')
SELECT 'client_rows' AS item, count(*)::VARCHAR AS value FROM client_list_attribution
UNION
SELECT 'window_start', window_start::VARCHAR FROM covered
UNION
SELECT 'window_end', window_end::VARCHAR FROM covered
UNION
SELECT 'expiring_date', process_dt::VARCHAR FROM history_cutoff
