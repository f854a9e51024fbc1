-- uses: tuning_stretches
WITH watched AS (
    SELECT DISTINCT ad_evnt_key, sbsc_guid_key, airing_start + unnest(covered) AS moment
    FROM tuning_stretches
),
pieces AS (
    SELECT
        *,
        moment - row_number() OVER (PARTITION BY ad_evnt_key, sbsc_guid_key ORDER BY moment) AS piece
    FROM watched
)
SELECT
    ad_evnt_key,
    sbsc_guid_key,
    count(moment) AS watched_seconds,
    count(DISTINCT piece) AS stretches,
    watched_seconds / max(longest) AS watched_share
FROM (SELECT ad_evnt_key, sbsc_guid_key, max(spot_lgth) AS longest FROM tuning_stretches GROUP BY ALL)
LEFT JOIN pieces USING (ad_evnt_key, sbsc_guid_key)
GROUP BY ad_evnt_key, sbsc_guid_key
