SELECT
    ld_seq_nbr,
    (3 - grouping(product) - grouping(geography) - grouping(channel))::INT AS depth,
    product, geography, channel,
    count(*) AS row_cnt,
    count(DISTINCT client_id) AS client_cnt,
    count(DISTINCT nullif(bgid, '-1')) AS households,
    coalesce(sum(impression_contribution), 0) AS impressions
FROM exposure_history
WHERE ld_seq_nbr IS NOT NULL
GROUP BY ld_seq_nbr, ROLLUP (product, geography, channel)
