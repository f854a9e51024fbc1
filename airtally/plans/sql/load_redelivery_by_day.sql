SELECT
    product,
    viewership_start_ts_utc::DATE AS view_dt,
    count(*) AS row_cnt,
    count(DISTINCT nullif(bgid, '-1')) AS households,
    coalesce(sum(impression_contribution), 0) AS contribution
FROM exposure_history
WHERE ld_seq_nbr = 96
GROUP BY ALL
