-- uses: dated_linear_exposures
SELECT DISTINCT * EXCLUDE (list, event_dt) FROM dated_linear_exposures WHERE list = 'tagged'
