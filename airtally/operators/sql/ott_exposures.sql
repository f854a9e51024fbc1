-- uses: ott_exposures_by_run
SELECT * EXCLUDE (run) FROM ott_exposures_by_run WHERE run = 'weekly'
