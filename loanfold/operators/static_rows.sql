-- The typed static rows with their derived fields.
SELECT
    source, form, row_no, batch,
    v['fico']::INT AS fico, v['fp_dt']::DATE AS fp_dt, v['first_time'] AS first_time,
    v['mat_dt']::DATE AS mat_dt, v['msa_d'] AS msa_d, v['mi']::INT AS mi, v['units']::INT AS units,
    v['occ'] AS occ, v['cltv']::INT AS cltv, v['dti']::INT AS dti, v['opb']::FLOAT AS opb,
    v['ltv']::INT AS ltv, v['rate']::FLOAT AS rate, v['channel'] AS channel, v['p_pen'] AS p_pen,
    v['am_type'] AS am_type, v['state'] AS state, v['prop_type'] AS prop_type, v['zip'] AS zip,
    v['ln_id'] AS ln_id, v['purpose'] AS purpose, v['term']::INT AS term,
    v['num_borr']::INT AS num_borr, v['seller'] AS seller, v['servicer'] AS servicer,
    v['s_conform'] AS s_conform, v['pre_harp_ln_id'] AS pre_harp_ln_id, v['program'] AS program,
    v['harp'] AS harp, v['val_mthd'] AS val_mthd, v['io'] AS io,
    src_path AS file_static,
    year(fp_dt) || 'Q' || quarter(fp_dt) AS vintage,
    CASE
        WHEN list_has_any(failed_fields, ['opb', 'ltv']) THEN -1
        WHEN opb::DOUBLE / (ltv / 100) BETWEEN 1000 AND 5000000 THEN opb::DOUBLE / (ltv / 100)
        ELSE -1
    END::FLOAT AS prop_val,
    failed_fields || if(prop_val = -1, ['prop_val'], []) AS failed,
    if(failed = [], '', ':' || array_to_string(failed, ':') || ':') AS qa_static
FROM judged_rows
WHERE layout = 'static'
