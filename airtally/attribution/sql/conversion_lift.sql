-- uses: subscriber_households, subscriber_geo_offset
WITH households AS (
    SELECT bgid, min(geography) AS market
    FROM subscriber_households JOIN subscriber_geo_offset USING (sbsc_guid_key)
    WHERE bgid <> '-1'
    GROUP BY ALL
),
viewers AS (
    SELECT DISTINCT client_id, bgid, true AS saw FROM exposure_history
    WHERE viewership_start_ts_utc::DATE BETWEEN '2023-12-04' AND '2023-12-17'
),
converters AS (
    SELECT DISTINCT client_id, bgid, true AS converts FROM conversions
    WHERE conv_ts::DATE BETWEEN '2023-12-18' AND '2023-12-24'
),
markets AS (
    SELECT
        client_id, market,
        count(saw) AS exposed,
        count(*) FILTER (saw AND converts) AS exposed_converters,
        count(*) - count(saw) AS controls,
        count(*) FILTER (saw IS NULL AND converts) AS control_converters
    FROM (SELECT * FROM (SELECT DISTINCT client_id FROM viewers), households)
    LEFT JOIN viewers USING (client_id, bgid)
    LEFT JOIN converters USING (client_id, bgid)
    GROUP BY ALL
)
SELECT
    client_id,
    sum(exposed)::BIGINT AS exposed,
    sum(exposed_converters)::BIGINT AS exposed_converters,
    sum(controls)::BIGINT AS controls,
    sum(control_converters)::BIGINT AS control_converters,
    sum(exposed * control_converters / controls) AS expected,
    sum(exposed_converters) / nullif(expected, 0) AS lift
FROM markets
WHERE exposed > 0 AND controls > 0
GROUP BY client_id
