-- uses: subscriber_households
WITH RECURSIVE raked (step, dma_cd_key, stn_key, all_rows, identified_rows, weight) AS (
    SELECT
        0, dma_cd_key, stn_key, count(*),
        count(*) FILTER (sbsc_guid_key IN (
            SELECT sbsc_guid_key FROM subscriber_households WHERE product = 'LINEAR' AND bgid <> '-1'
        )),
        1::DOUBLE
    FROM tuning_events
    WHERE dma_cd_key <> -1 AND stn_key <> -1
    GROUP BY dma_cd_key, stn_key
    UNION ALL
    SELECT
        step + 1, dma_cd_key, stn_key, all_rows, identified_rows,
        weight * sum(all_rows) OVER margin / nullif(sum(weight * identified_rows) OVER margin, 0)
    FROM raked
    WHERE step < 20
    WINDOW margin AS (PARTITION BY if(step % 2 = 0, dma_cd_key, stn_key))
)
SELECT * EXCLUDE (step) FROM raked WHERE step = 20 AND identified_rows > 0
