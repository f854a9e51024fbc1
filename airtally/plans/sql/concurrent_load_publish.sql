-- uses: extract_rows_by_run, weekly_exposure_load
SELECT * FROM weekly_exposure_load
QUALIFY ld_seq_nbr IS DISTINCT FROM 101
    AND dense_rank() OVER (ORDER BY process_dt DESC NULLS FIRST) < 5
UNION ALL
SELECT * EXCLUDE (run) FROM extract_rows_by_run WHERE run = 'requested'
