-- uses: extract_rows_by_run
SELECT * EXCLUDE (run) FROM extract_rows_by_run WHERE run = 'weekly'
