WITH so_far AS (
    SELECT *, [e FOR e IN monthly IF e.month BETWEEN DATE '1970-01-02' AND DATE '2021-12-01']
        AS seen
    FROM loan_rows
)
SELECT file_static, ln_id, vintage, state, fico, e.month, e.upb, e.dq, e.reo, e.cur_rate,
    e.age_fp_dt, date_diff('month', e.month, DATE '2021-12-01')::INT AS months_stale
FROM (SELECT *, seen[-1] AS e FROM so_far)
WHERE list_bool_and([s.zb IN ('00', 'X') FOR s IN seen])
