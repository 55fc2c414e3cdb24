WITH with_peers AS (
    SELECT servicer, defaulted, avg(defaulted::INT) OVER (
        PARTITION BY year(fp_dt), floor(fico / 20), floor(ltv / 10)) AS expectation
    FROM loan_outcomes
)
SELECT servicer, count(*) AS loans, count(*) FILTER (defaulted) AS defaults,
    sum(expectation) AS expected, defaults / nullif(expected, 0) AS ratio
FROM with_peers
GROUP BY servicer
