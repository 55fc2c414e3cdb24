SELECT * EXCLUDE (source, form, row_no) FROM static_rows WHERE source = 'raw' AND form = 'cleaned'
