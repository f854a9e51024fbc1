-- uses: dated_ott_exposures
SELECT DISTINCT * EXCLUDE (list, event_dt) FROM dated_ott_exposures WHERE list = 'tagged'
