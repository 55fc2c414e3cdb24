SELECT
    vintage, standard, count(*) AS loans, coalesce(sum(weight), 0) AS opb_total,
    sum(weight * nullif(fico, -1)) / sum(weight) FILTER (fico != -1) AS wa_fico,
    sum(weight * nullif(ltv, -1)) / sum(weight) FILTER (ltv != -1) AS wa_ltv,
    sum(weight * nullif(dti, -1)) / sum(weight) FILTER (dti != -1) AS wa_dti,
    sum(weight * nullif(rate, -1)) / sum(weight) FILTER (rate != -1) AS wa_rate,
    avg(nullif(prop_val, -1)) AS mean_prop_val,
    avg((purpose = 'P')::INT) AS purchase_share,
    avg((occ = 'I')::INT) AS investor_share
FROM (SELECT *, nullif(opb, -1)::DOUBLE AS weight FROM loan_rows)
GROUP BY ALL
