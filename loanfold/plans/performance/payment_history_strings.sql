WITH calendar AS (
    SELECT batch, ln_id, max(month) AS last_month, max(n) - unnest(range(24)) AS n
    FROM loan_months GROUP BY batch, ln_id
), strings AS (
    SELECT batch, ln_id, last_month, string_agg(CASE
        WHEN month IS NULL THEN '-' WHEN reo = 'Y' THEN 'R' WHEN dq IS NULL THEN 'X'
        ELSE least(dq, 9)::VARCHAR END, '' ORDER BY n) AS pay_string
    FROM calendar LEFT JOIN loan_months USING (batch, ln_id, n)
    GROUP BY ALL
)
SELECT *, len(regexp_extract_all(pay_string, '[1-9R]'))::INT AS times_late,
    length(regexp_extract(pay_string, '0*$'))::INT AS clean_streak
FROM strings
