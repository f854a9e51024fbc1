-- The loads that the named queries run by default, with their client list and event dates.
-- uses: reporting_windows
SELECT run, 'tagged' AS list, window_start, window_end, ld_seq_nbr, run_dt, hour_of_day
FROM (
    VALUES
        ('weekly', 100, DATE '2024-01-24', 6),
        ('weekly rerun', 100, DATE '2024-01-24', 18),
        ('missed week 1', 100, DATE '2024-01-10', 6),
        ('missed week 2', 101, DATE '2024-01-17', 6),
        ('missed week 3', 102, DATE '2024-01-24', 6)
) AS weekly (run, ld_seq_nbr, run_dt, hour_of_day)
JOIN reporting_windows USING (run_dt)
UNION ALL
VALUES
    ('requested reload', 'requested', DATE '2024-01-03', DATE '2024-01-23', 97, DATE '2024-01-24', 15),
    ('requested', 'requested', DATE '2024-01-03', DATE '2024-01-23', 101, DATE '2024-01-24', 15),
    ('requested delivery', 'requested', DATE '2024-01-01', DATE '2024-01-14', 101, DATE '2024-01-24', 15)
