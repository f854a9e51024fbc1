-- uses: linear_exposures_by_run
SELECT * EXCLUDE (run) FROM linear_exposures_by_run WHERE run = 'weekly'
