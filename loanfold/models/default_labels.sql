-- The loans that the default model scores, with their outcome.
SELECT batch, ln_id, bucket >= 16 AS holdout,
    bool_or(in_default AND date_diff('month', fp_dt, month) < 24)::INT AS label
FROM loan_terms JOIN loan_months USING (batch, ln_id) JOIN loan_buckets USING (ln_id)
WHERE fp_dt IS NOT NULL
GROUP BY ALL
