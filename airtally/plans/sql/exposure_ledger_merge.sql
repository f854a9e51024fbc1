WITH per_load AS (
    SELECT
        product, client_id, campaign, bgid, spot_id, viewership_start_ts_utc, ld_seq_nbr,
        max(impression_contribution) AS contribution
    FROM exposure_history
    WHERE ld_seq_nbr IS NOT NULL
    GROUP BY ALL
)
SELECT
    product, client_id, campaign, bgid, spot_id, viewership_start_ts_utc,
    min(ld_seq_nbr) AS first_seq,
    max(ld_seq_nbr) AS last_seq,
    count(*) AS load_cnt,
    last(contribution ORDER BY ld_seq_nbr) AS impression_contribution
FROM per_load
GROUP BY ALL
