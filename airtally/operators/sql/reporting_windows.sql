WITH days AS (SELECT * FROM ref_dims WHERE kind = 'calendar')
SELECT DISTINCT
    run.clndr_dt AS run_dt,
    last_week.clndr_week_start_dt - 7 AS window_start,
    last_week.clndr_week_end_dt AS window_end
FROM days AS run
JOIN days AS last_week ON last_week.clndr_week_end_dt + 1 = run.clndr_week_start_dt
WHERE run.clndr_dt IS NOT NULL
