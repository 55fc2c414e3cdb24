SELECT batch, ln_id, update_id, sent_at, month, upb, dq, state, servicer
FROM feed_rows
ANTI JOIN (SELECT * FROM cleaned_monthly WHERE dq >= 3 OR reo = 'Y') USING (batch, ln_id)
LEFT JOIN loan_terms USING (batch, ln_id)
WHERE form = 'checked' AND op != 'D' AND (dq >= 3 OR reo = 'Y')
QUALIFY row_number() OVER (PARTITION BY batch, ln_id ORDER BY sent_at, update_id) = 1
