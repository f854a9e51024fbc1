-- uses: history_cutoff
SELECT * FROM exposure_history ANTI JOIN history_cutoff USING (process_dt)
