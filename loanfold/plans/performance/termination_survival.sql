WITH ends AS (
    SELECT year(fp_dt)::INT AS fp_year, arg_min(zb, n) FILTER (zb != '00') AS zb,
        date_diff('month', fp_dt, coalesce(min(month) FILTER (zb != '00'), max(month)))::INT + 1
            AS loan_age
    FROM loan_terms JOIN loan_months USING (batch, ln_id)
    GROUP BY batch, ln_id, fp_dt
), ages AS (
    SELECT fp_year, loan_age,
        (sum(count(*)) OVER (PARTITION BY fp_year ORDER BY loan_age DESC))::BIGINT AS at_risk,
        count(*) FILTER (zb = '01') AS prepaid,
            count(*) FILTER (zb IN ('02', '03', '09')) AS liquidated
    FROM ends WHERE loan_age >= 1 GROUP BY fp_year, loan_age
), curve AS (
    SELECT *, product(1 - (prepaid + liquidated) / at_risk) OVER (
        PARTITION BY fp_year ORDER BY loan_age) AS survival
    FROM ages
), shifted AS (
    SELECT *, lag(survival, 1, 1) OVER (PARTITION BY fp_year ORDER BY loan_age) AS reached
    FROM curve
)
SELECT * EXCLUDE (reached), sum(reached * prepaid / at_risk) OVER so_far AS cum_prepaid,
    sum(reached * liquidated / at_risk) OVER so_far AS cum_liquidated
FROM shifted
WINDOW so_far AS (PARTITION BY fp_year ORDER BY loan_age)
