SELECT *
FROM ott_events
WHERE evnt_nm = 'defaultImpression' AND exclude_rec = 0 AND sbsc_guid_key <> -1
