SELECT
    year(fcl_month)::INT AS fcl_year, latest.zb, count(*) AS loans, sum(zb_upb) AS balance,
    sum(list_sum([if(p = -1, 0, p) FOR p IN [fcl_pro_net, fcl_pro_mi, fcl_pro_mw]])) AS proceeds,
    sum(if(fcl_exp = -1, 0, fcl_exp)) AS expenses,
    sum(fcl_loss) AS loss,
    -sum(fcl_loss) / sum(zb_upb) AS severity
FROM loan_outcomes
WHERE fcl_month > DATE '1970-01-01' AND zb_upb > 0 AND fcl_loss != -1
    AND latest.zb IN ('02', '03', '09')
GROUP BY ALL
