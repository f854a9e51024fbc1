SELECT client_id, bgid, conv_ts, coalesce(max(value_cents), 0) AS value_cents
FROM conversions
WHERE client_id IS NOT NULL AND conv_ts IS NOT NULL
GROUP BY ALL
