SELECT *
FROM exposure_history
WHERE bgid = '-1'
   OR bgid IN (SELECT bgid FROM subscriber_records WHERE kind = 'xref' AND curr_flg = 'Y')
