SELECT batch, ln_id, pre_harp_ln_id AS prior_ln_id, prior.batch AS prior_batch,
    rate, prior.rate AS prior_rate, ltv, prior.ltv AS prior_ltv, opb, prior.opb AS prior_opb,
    date_diff('month', prior.fp_dt, fp_dt)::INT AS months_between
FROM loan_terms LEFT JOIN prior_loans USING (batch, ln_id)
WHERE pre_harp_ln_id != ''
