SELECT a.batch, a.ln_id, (a.month + INTERVAL 1 MONTH)::DATE AS gap_start,
    (b.month - INTERVAL 1 MONTH)::DATE AS gap_end, (b.n - a.n - 1)::INT AS months_missing
FROM loan_months a ASOF JOIN loan_months b ON a.batch = b.batch AND a.ln_id = b.ln_id AND a.n < b.n
WHERE b.n > a.n + 1
