-- uses: extract_rows_by_run
WITH after_first AS (
    SELECT * FROM exposure_history
    QUALIFY ld_seq_nbr IS DISTINCT FROM 100
        AND dense_rank() OVER (ORDER BY process_dt DESC NULLS FIRST) < 5
    UNION ALL
    SELECT * EXCLUDE (run) FROM extract_rows_by_run WHERE run = 'missed week 1'
),
after_second AS (
    SELECT * FROM after_first
    QUALIFY ld_seq_nbr IS DISTINCT FROM 101
        AND dense_rank() OVER (ORDER BY process_dt DESC NULLS FIRST) < 5
    UNION ALL
    SELECT * EXCLUDE (run) FROM extract_rows_by_run WHERE run = 'missed week 2'
)
SELECT * FROM after_second
QUALIFY ld_seq_nbr IS DISTINCT FROM 102
    AND dense_rank() OVER (ORDER BY process_dt DESC NULLS FIRST) < 5
UNION ALL
SELECT * EXCLUDE (run) FROM extract_rows_by_run WHERE run = 'missed week 3'
