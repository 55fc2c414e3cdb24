-- One row per static loan, with each field's greatest checked value.
SELECT batch, ln_id, max(COLUMNS(* EXCLUDE (source, form, row_no, batch, ln_id, failed, qa_static)))
FROM static_rows
WHERE source = 'raw' AND form = 'checked'
GROUP BY batch, ln_id
