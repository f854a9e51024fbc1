SELECT process_dt, (row_number() OVER (ORDER BY process_dt DESC NULLS FIRST))::INT AS date_rank
FROM (SELECT DISTINCT process_dt FROM exposure_history)
QUALIFY date_rank >= 5
