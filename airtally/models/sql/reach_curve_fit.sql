-- uses: campaign_reach_frequency
SELECT
    product,
    count(*) AS points,
    if(min(exposures) < max(exposures), exp(regr_intercept(ln(households), ln(exposures))), NULL)
        AS factor,
    if(min(exposures) < max(exposures), regr_slope(ln(households), ln(exposures)), NULL) AS exponent,
    factor * pow(1000, exponent) AS reach_at_1000
FROM campaign_reach_frequency
GROUP BY product
