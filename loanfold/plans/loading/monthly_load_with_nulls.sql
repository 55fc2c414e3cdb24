SELECT * EXCLUDE (source, form, row_no, batch, qa_monthly)
FROM monthly_rows
WHERE source = 'raw' AND form = 'checked'
