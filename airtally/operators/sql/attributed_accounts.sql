SELECT DISTINCT tie.trfc_id, acct_id, account.acct_nm
FROM crm_records AS tie
JOIN crm_records AS account USING (acct_id)
WHERE tie.kind = 'traffic' AND tie.current_flg = 'Y' AND tie.trfc_typ = 'Account'
  AND account.kind = 'account' AND account.use_flg = 1
  AND account.eff_end_dt IN ('2099-12-31', '2099/12/31')
  AND acct_id IN (
      SELECT acct_id
      FROM crm_records
      WHERE kind = 'opportunity' AND src_del_flg = 0
        AND contains(upper(opp_desc), '#SITEATTRIBUTION')
  )
