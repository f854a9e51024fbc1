-- uses: distinct_exposures
WITH leaders AS (
    SELECT client_id, list(DISTINCT bgid) AS audience
    FROM distinct_exposures
    GROUP BY ALL
    ORDER BY len(audience) DESC, client_id
    LIMIT 50
)
SELECT
    a.client_id AS client_a,
    b.client_id AS client_b,
    len(a.audience) AS households_a,
    len(b.audience) AS households_b,
    len(list_intersect(a.audience, b.audience)) AS shared,
    shared / (households_a + households_b - shared) AS jaccard
FROM leaders AS a
JOIN leaders AS b ON a.client_id < b.client_id
