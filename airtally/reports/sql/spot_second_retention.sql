-- uses: tuning_stretches
WITH every_second AS (
    SELECT *, unnest(range(spot_lgth))::INT AS spot_second
    FROM tuning_stretches
    WHERE spot_key IS NOT NULL AND spot_lgth <= 300
),
per_view AS (
    SELECT
        spot_key, spot_lgth, spot_second, ad_evnt_key, sbsc_guid_key,
        bool_or(list_contains(covered, spot_second)) AS was_tuned
    FROM every_second
    GROUP BY ALL
)
SELECT
    spot_key, spot_lgth, spot_second,
    count(*) AS views,
    count(*) FILTER (was_tuned) AS tuned,
    tuned / views AS retention
FROM per_view
GROUP BY spot_key, spot_lgth, spot_second
