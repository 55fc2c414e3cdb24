-- The loan table's rows with their last history entry and whether they ever defaulted.
SELECT *, monthly[-1] AS latest,
    list_bool_or([e.dq >= 3 OR e.reo = 'Y' FOR e IN monthly]) AS serious,
    serious OR list_has_any([e.zb FOR e IN monthly], ['02', '03', '09']) AS defaulted
FROM loan_rows
