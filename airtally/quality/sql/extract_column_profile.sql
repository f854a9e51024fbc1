WITH cells AS (
    SELECT
        ld_seq_nbr,
        product,
        unnest([
            'campaign', 'channel', 'client_name', 'client_id', 'geography', 'bgid', 'station',
            'spot_id', 'spot_name', 'spot_length'
        ]) AS column_name,
        unnest([
            campaign, channel, client_name, client_id, geography, bgid, station,
            spot_id::VARCHAR, spot_name, spot_length::VARCHAR
        ]) AS value
    FROM exposure_history
)
SELECT
    ld_seq_nbr, product, column_name,
    count(*) AS row_cnt,
    count(*) FILTER (value IS NULL) AS null_cnt,
    count(*) FILTER (value = '-1') AS unknown_cnt,
    count(*) FILTER (value = '') AS empty_cnt,
    count(DISTINCT value) AS distinct_cnt
FROM cells
GROUP BY ALL
