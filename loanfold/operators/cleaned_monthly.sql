SELECT * EXCLUDE (source, form, row_no) FROM monthly_rows WHERE source = 'raw' AND form = 'cleaned'
