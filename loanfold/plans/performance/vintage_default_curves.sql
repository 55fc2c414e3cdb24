WITH loans AS (
    SELECT batch, ln_id, vintage, opb,
        min(date_diff('month', fp_dt, month) + 1) FILTER (in_default) AS default_age,
        max(date_diff('month', fp_dt, month) + 1) AS last_age
    FROM loan_terms JOIN loan_months USING (batch, ln_id)
    WHERE fp_dt IS NOT NULL
    GROUP BY ALL
), ages AS (
    SELECT vintage, unnest(range(1, max(last_age) + 1))::INT AS loan_age FROM loans GROUP BY vintage
)
SELECT vintage, loan_age, count(*) AS loans,
    count(*) FILTER (default_age <= loan_age) AS cum_defaults,
    cum_defaults / count(*) AS cum_default_rate,
    coalesce(sum(opb) FILTER (default_age <= loan_age), 0) / sum(opb) AS cum_opb_rate
FROM loans JOIN ages USING (vintage)
GROUP BY vintage, loan_age
