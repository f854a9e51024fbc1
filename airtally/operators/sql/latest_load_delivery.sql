-- uses: history_as_delivered
SELECT * EXCLUDE (ld_seq_nbr, process_dt)
FROM history_as_delivered
QUALIFY ld_seq_nbr = max(ld_seq_nbr) OVER ()
