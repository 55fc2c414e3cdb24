SELECT
    ln_id, file_static IS NOT NULL AS found, file_static, vintage, servicer, opb, zb_dt,
    [e.month FOR e IN monthly] AS monthly_month,
    [e.upb FOR e IN monthly] AS monthly_upb,
    [e.dq FOR e IN monthly] AS monthly_dq,
    all_fail
FROM (SELECT DISTINCT coalesce(trim(ln_id, ' '), '') AS ln_id FROM monthly_updates WHERE op = 'D')
LEFT JOIN loan_rows USING (ln_id)
