-- uses: two_newest_loads
WITH shared_days AS (
    SELECT *
    FROM two_newest_loads
    WHERE viewership_start_ts_utc IS NOT NULL
    QUALIFY count(DISTINCT age) OVER (PARTITION BY viewership_start_ts_utc::DATE) = 2
),
compared AS (
    SELECT
        product, client_id, campaign, bgid, spot_id, viewership_start_ts_utc,
        CASE WHEN max(age) = 1 THEN 'added' WHEN min(age) = 2 THEN 'removed' ELSE 'changed' END
            AS change,
        max(impression_contribution) FILTER (age = 2) AS old_contribution,
        max(impression_contribution) FILTER (age = 1) AS new_contribution
    FROM shared_days
    GROUP BY ALL
)
SELECT * FROM compared WHERE change <> 'changed' OR old_contribution IS DISTINCT FROM new_contribution
