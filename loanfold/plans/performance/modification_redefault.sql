SELECT m.batch, m.ln_id, m.month AS mod_month, earlier.cur_rate AS rate_before,
    m.cur_rate AS rate_after, earlier.upb AS upb_before, m.upb AS upb_after,
        earlier.dq AS dq_before,
    count(later.n)::INT AS months_seen,
        min(later.month) FILTER (later.in_default) AS redefault_month
FROM loan_months m
LEFT JOIN loan_months earlier
    ON earlier.batch = m.batch AND earlier.ln_id = m.ln_id AND earlier.n = m.n - 1
LEFT JOIN loan_months later
    ON later.batch = m.batch AND later.ln_id = m.ln_id AND later.n BETWEEN m.n + 1 AND m.n + 12
WHERE m.mod = 'Y'
GROUP BY ALL
