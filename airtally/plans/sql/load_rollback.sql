SELECT * FROM exposure_history WHERE ld_seq_nbr IS DISTINCT FROM 99
