WITH liquidations AS (
    SELECT batch, ln_id, min(n) AS sold FROM loan_months WHERE status = 'liquidated' GROUP BY ALL
), timelines AS (
    SELECT batch, ln_id, (sold - max(n) FILTER (dq = 0 AND n < sold))::INT AS months,
        bool_or(reo = 'Y') AS repossessed
    FROM loan_months JOIN liquidations USING (batch, ln_id)
    WHERE n <= sold
    GROUP BY batch, ln_id, sold
)
SELECT coalesce(state, 'XX') AS state, count(*) AS loans, avg(months) AS mean_months,
    list_sort(list(months))[(loans + 1) // 2] AS median_months,
    list_sort(list(months))[(9 * loans + 9) // 10] AS p90_months,
    avg(repossessed::INT) AS reo_share
FROM timelines JOIN loan_terms USING (batch, ln_id)
WHERE months IS NOT NULL
GROUP BY 1
