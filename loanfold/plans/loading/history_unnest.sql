SELECT file_static, ln_id, vintage, generate_subscripts(monthly, 1)::INT AS entry_no,
    unnest(monthly, recursive := true)
FROM loan_rows
