SELECT
    batch, ln_id, month, upb,
    least(greatest(date_diff('month', fp_dt, month) + 1, 0), term)::INT AS payments_due,
    opb * if(rate = 0, 1 - payments_due / term, (1 - g ^ (payments_due - term)) / (1 - g ^ (-term)))
        AS scheduled_upb,
    if(payments_due = term, NULL, upb / scheduled_upb) AS upb_ratio
FROM (SELECT *, 1 + rate::DOUBLE / 1200 AS g FROM loan_terms) JOIN loan_months USING (batch, ln_id)
WHERE am_type = 'FRM' AND io = 'N' AND opb + rate + term IS NOT NULL AND fp_dt IS NOT NULL
    AND upb > 0
QUALIFY n = max(n) OVER (PARTITION BY batch, ln_id)
