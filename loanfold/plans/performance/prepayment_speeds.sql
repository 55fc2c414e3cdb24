SELECT year(fp_dt)::INT AS fp_year, next.month, count(*) AS at_risk,
    count(*) FILTER (next.zb = '01') AS prepaid, sum(upb) AS start_upb,
    sum(if(next.zb = '01', upb, 0)) AS prepaid_upb, prepaid_upb / start_upb AS smm,
    1 - (1 - smm) ^ 12 AS cpr
FROM month_pairs JOIN loan_terms USING (batch, ln_id)
WHERE fp_dt IS NOT NULL AND zb = '00' AND upb > 0 AND next.n IS NOT NULL
GROUP BY fp_year, next.month
