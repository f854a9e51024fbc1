-- uses: latest_load_delivery
SELECT
    *,
    nullif(concat_ws(
        ',',
        if(campaign <> '', NULL, 'no_campaign'),
        if(client_id <> '', NULL, 'no_client'),
        if(bgid = '-1', 'no_household', NULL),
        if(spot_id IS NULL, 'no_spot', NULL),
        if("timestamp" IS NULL, 'no_time', NULL),
        if(impression_contribution BETWEEN 0 AND 1, NULL, 'bad_share')
    ), '') AS faults
FROM latest_load_delivery
