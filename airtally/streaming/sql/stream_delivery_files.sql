-- uses: history_as_delivered
SELECT * EXCLUDE (process_dt) FROM history_as_delivered WHERE ld_seq_nbr IS NOT NULL
