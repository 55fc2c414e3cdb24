SELECT * EXCLUDE (batch) FROM loan_rows
