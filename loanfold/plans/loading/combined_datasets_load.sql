SELECT run, standard, vintage, count(*) AS loans, sum(len(monthly))::BIGINT AS months,
    sum(if(opb = -1, 0, opb)) AS opb_total
FROM loan_rows
JOIN (VALUES (1, 'N'), (2, 'Y'), (3, 'Y'), (3, 'N')) runs(run, standard) USING (standard)
GROUP BY ALL
