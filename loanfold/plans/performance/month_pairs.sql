-- Each loan-month with the whole of the next calendar month, which is null if it is not reported.
SELECT a.*, b.next
FROM loan_months a
LEFT JOIN (SELECT batch, ln_id, n - 1 AS n, loan_months AS next FROM loan_months) b
    USING (batch, ln_id, n)
