-- The typed monthly rows with their derived fields.
SELECT
    source, form, row_no, batch,
    v['ln_id'] AS ln_id, v['month']::DATE AS month, v['upb']::FLOAT AS upb, v['dq_stat'] AS dq_stat,
    v['age']::INT AS age, v['r_term_lgl']::INT AS r_term_lgl, v['defect_dt']::DATE AS defect_dt,
    v['mod'] AS mod, v['zb'] AS zb, v['zb_dt']::DATE AS zb_dt, v['cur_rate']::FLOAT AS cur_rate,
    v['defrl']::FLOAT AS defrl, v['lp_dt']::DATE AS lp_dt, v['fcl_pro_mi']::FLOAT AS fcl_pro_mi,
    v['fcl_pro_net']::FLOAT AS fcl_pro_net, v['fcl_pro_mw']::FLOAT AS fcl_pro_mw,
    v['fcl_exp']::FLOAT AS fcl_exp, v['fcl_l_exp']::FLOAT AS fcl_l_exp,
    v['fcl_p_exp']::FLOAT AS fcl_p_exp, v['fcl_taxes']::FLOAT AS fcl_taxes,
    v['fcl_m_exp']::FLOAT AS fcl_m_exp, v['fcl_loss']::FLOAT AS fcl_loss,
    v['mod_t_loss']::FLOAT AS mod_t_loss, v['step_mod'] AS step_mod, v['pay_pl'] AS pay_pl,
    v['e_ltv']::INT AS e_ltv, v['zb_upb']::FLOAT AS zb_upb, v['accr_int']::FLOAT AS accr_int,
    v['dq_dis'] AS dq_dis, v['bap'] AS bap, v['mod_c_loss']::FLOAT AS mod_c_loss,
    v['int_upb']::FLOAT AS int_upb,
    src_path AS file_monthly,
    coalesce(try_cast(dq_stat AS INT), if(form = 'cleaned', -1, NULL)) AS dq,
    if(dq_stat = 'RA', 'Y', 'N') AS reo,
    failed_fields || if(dq >= 0, [], ['dq']) AS failed,
    if(failed = [], '', ':' || array_to_string(failed, ':') || ':') AS qa_monthly
FROM judged_rows
WHERE layout = 'monthly'
