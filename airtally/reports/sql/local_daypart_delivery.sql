-- uses: newest_load
SELECT
    client_id,
    product,
    local_ts::DATE AS local_dt,
    CASE
        WHEN hour(local_ts) < 6 THEN 'overnight'
        WHEN hour(local_ts) < 12 THEN 'morning'
        WHEN hour(local_ts) < 18 THEN 'afternoon'
        WHEN hour(local_ts) < 24 THEN 'evening'
        ELSE 'unknown'
    END AS daypart,
    count(*) AS row_cnt,
    coalesce(sum(impression_contribution), 0) AS impressions
FROM (
    SELECT *, viewership_start_ts_utc::TIMESTAMP + to_hours(spot_local_utc_offset) AS local_ts
    FROM newest_load
)
GROUP BY ALL
