-- The rows of the loan table with their batch.
SELECT
    batch, fico, fp_dt, first_time, mat_dt, msa_d, mi, units, occ, cltv, dti, opb, ltv, rate,
    channel, p_pen, am_type, state, prop_type, zip[1:3] AS zip3, ln_id, bucket, purpose, term,
    num_borr, seller, servicer, s_conform, pre_harp_ln_id, program, harp, val_mthd, io,
    file_static, vintage, prop_val,
    if(file_static LIKE '%excl%', 'N', 'Y') AS standard,
    [{
        'month': e.month, 'upb': e.upb, 'dq': e.dq, 'reo': e.reo, 'age': e.age,
        'r_term_lgl': e.r_term_lgl, 'mod': e.mod, 'zb': e.zb, 'cur_rate': e.cur_rate,
        'defrl': e.defrl, 'pay_pl': e.pay_pl, 'dq_dis': e.dq_dis, 'int_upb': e.int_upb,
        'accr_int': e.accr_int,
        'age_fp_dt': if(year(fp_dt) > 1990, date_diff('month', fp_dt, e.month) + 1, -1000),
        'e_ltv': e.e_ltv, 'bap': e.bap
    } FOR e IN entries] AS monthly,
    maxima.* EXCLUDE (batch, ln_id),
    foreclosure.* EXCLUDE (batch, ln_id),
    mod_t_loss, mod, qa, all_fail
FROM cleaned_static
JOIN loan_histories USING (batch, ln_id)
JOIN loan_maxima maxima USING (batch, ln_id)
JOIN last_foreclosure foreclosure USING (batch, ln_id)
JOIN modification_history USING (batch, ln_id)
JOIN loan_qa_ledger USING (batch, ln_id)
JOIN loan_buckets USING (ln_id)
