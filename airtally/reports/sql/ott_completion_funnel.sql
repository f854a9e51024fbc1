-- uses: plays
SELECT
    cmpgn_key,
    count(*) AS plays,
    count(*) FILTER (reached_midpoint) AS midpoints,
    count(*) FILTER (completed) AS completes,
    count(*) FILTER (was_clicked) AS clicked,
    completes / count(*) AS completion_rate
FROM plays
GROUP BY cmpgn_key
