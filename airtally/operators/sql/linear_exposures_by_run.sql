-- uses: default_runs, dated_linear_exposures
SELECT DISTINCT run, exposure.* EXCLUDE (list, event_dt)
FROM dated_linear_exposures AS exposure
JOIN default_runs USING (list)
WHERE event_dt BETWEEN window_start AND window_end
