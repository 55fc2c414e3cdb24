SELECT batch, ln_id, if(m = 0, 'static_only', 'monthly_only') AS side, s + m AS n_rows,
    EXISTS (
        SELECT * FROM rows_per_loan other
        WHERE other.ln_id = loan.ln_id AND if(loan.m = 0, other.m, other.s) > 0
    ) AS in_other_batch
FROM rows_per_loan loan
WHERE s = 0 OR m = 0
