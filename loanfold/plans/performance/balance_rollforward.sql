WITH open_months AS (
    SELECT * FROM loan_months WHERE zb = '00' AND upb > 0
), movements AS (
    SELECT month, coalesce(was, 0)::DOUBLE AS was, status, zb,
        if(zb = '00' AND upb > 0, upb, 0)::DOUBLE AS now,
        was IS NOT NULL AND (zb = '00' AND upb >= 0) IS TRUE AS stayed
    FROM loan_months FULL JOIN (
        SELECT batch, ln_id, (month + INTERVAL 1 MONTH)::DATE AS month, upb AS was FROM open_months
    ) USING (batch, ln_id, month)
)
SELECT
    month,
    sum(was) AS opening_upb,
    sum(if(stayed, was - now, 0)) AS principal_paid,
    sum(if(status = 'prepaid', was, 0)) AS prepaid,
    sum(if(status = 'liquidated', was, 0)) AS liquidated,
    sum(if(status = 'removed', was, 0)) AS removed,
    sum(if(stayed OR zb != '00', 0, was)) AS unreported,
    sum(if(stayed, 0, now)) AS entered,
    sum(now) AS closing_upb
FROM movements
WHERE was + now > 0 AND month <= (SELECT max(month) FROM loan_months)
GROUP BY month
