-- The loan-months that the prepayment model scores, with their outcome.
SELECT batch, ln_id, month, bucket >= 16 AS holdout, if(next.zb = '01', 1, 0) AS label
FROM month_pairs JOIN loan_terms USING (batch, ln_id) JOIN loan_buckets USING (ln_id)
WHERE zb = '00' AND upb > 0 AND next.n IS NOT NULL
