SELECT * FROM exposure_history QUALIFY ld_seq_nbr = max(ld_seq_nbr) OVER ()
