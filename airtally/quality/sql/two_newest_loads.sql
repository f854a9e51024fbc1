-- The rows of the newest load (age 1) and of the one before (age 2).
SELECT *, dense_rank() OVER (ORDER BY ld_seq_nbr DESC) AS age
FROM exposure_history
WHERE ld_seq_nbr IS NOT NULL
QUALIFY age <= 2
