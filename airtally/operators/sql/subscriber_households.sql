WITH xref AS (
    SELECT sbsc_guid_key, sia_id, coalesce(bgid, '-1') AS bgid
    FROM subscriber_records
    WHERE kind = 'xref' AND curr_flg = 'Y'
)
SELECT 'LINEAR' AS product, crosswalk.sbsc_guid_key, xref.bgid
FROM subscriber_records AS crosswalk
JOIN xref USING (sia_id)
WHERE crosswalk.kind = 'crosswalk' AND crosswalk.sbsc_guid_key <> -1
UNION
SELECT 'STREAMING_TV', sbsc_guid_key, bgid FROM xref WHERE sbsc_guid_key <> -1
