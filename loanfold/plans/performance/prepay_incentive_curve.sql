WITH market AS (
    SELECT fp_dt AS month, list_sort(list(rate))[(count(*) + 1) // 2]::DOUBLE AS market_rate
    FROM loan_terms WHERE rate IS NOT NULL GROUP BY fp_dt
)
SELECT (25 * floor(4 * (cur_rate - market_rate)))::INT AS incentive_bp, count(*) AS cases,
    count(*) FILTER (next.zb = '01') AS prepaid, sum(if(next.zb = '01', upb, 0)) / sum(upb) AS smm
FROM month_pairs JOIN market USING (month)
WHERE zb = '00' AND upb > 0 AND cur_rate IS NOT NULL AND next.n IS NOT NULL
GROUP BY ALL
