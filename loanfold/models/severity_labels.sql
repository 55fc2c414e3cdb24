-- The liquidated loans that the severity model scores, with their outcome.
SELECT batch, ln_id, bucket >= 16 AS holdout,
    least(greatest(arg_max(-fcl_loss::DOUBLE / zb_upb, n), -0.5), 1.5) AS severity
FROM loan_terms JOIN loan_months USING (batch, ln_id) JOIN loan_buckets USING (ln_id)
WHERE status = 'liquidated' AND zb_upb > 0 AND fcl_loss IS NOT NULL
GROUP BY ALL
