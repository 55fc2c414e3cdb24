SELECT
    month, count(*) AS loans, sum(upb) AS upb_total,
    count(*) FILTER (reo = 'N' AND dq = 0) AS n_current,
    count(*) FILTER (reo = 'N' AND dq = 1) AS n_30,
    count(*) FILTER (reo = 'N' AND dq = 2) AS n_60,
    count(*) FILTER (reo = 'N' AND dq >= 3) AS n_90_plus,
    count(*) FILTER (reo = 'Y') AS n_reo,
    count(*) FILTER (reo = 'N' AND dq IS NULL) AS n_unknown,
    sum(if(in_default, upb, 0)) / sum(upb) AS serious_upb_share
FROM loan_months
WHERE zb = '00' AND upb > 0
GROUP BY month
