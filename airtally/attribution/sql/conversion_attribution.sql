-- uses: distinct_conversions, distinct_exposures
WITH touches AS (
    SELECT c.*, e.product, e.campaign, e.seen_ts, e.spot_id,
        coalesce(pow(0.5, (epoch_us(c.conv_ts) - epoch_us(e.seen_ts)) / (48 * 3600e6)), 1) AS weight
    FROM distinct_conversions AS c
    LEFT JOIN distinct_exposures AS e
        ON e.client_id = c.client_id AND e.bgid = c.bgid
        AND e.seen_ts BETWEEN c.conv_ts - INTERVAL 168 HOUR AND c.conv_ts
),
credited AS (
    SELECT *,
        row_number() OVER (whole ORDER BY seen_ts, product, campaign NULLS FIRST) AS place,
        count(*) OVER whole AS touch_cnt,
        weight / sum(weight) OVER whole AS share
    FROM touches
    WINDOW whole AS (PARTITION BY client_id, bgid, conv_ts)
)
SELECT
    client_id, product, campaign,
    count(*) FILTER (place = 1) AS first_touch,
    count(*) FILTER (place = touch_cnt) AS last_touch,
    sum(1 / touch_cnt) AS even_credit,
    sum(share) AS decay_credit,
    sum(share * value_cents) AS decay_value_cents
FROM credited
GROUP BY ALL
