WITH judged AS (
    SELECT year(fp_dt)::INT AS fp_year, seller, opb,
        defect_dt > DATE '1970-01-01' OR list_contains([e.zb FOR e IN monthly], '96') AS defective
    FROM loan_rows
), sellers AS (
    SELECT fp_year, seller, count(*) AS loans, count(*) FILTER (defective) AS defects,
        defects / loans AS defect_rate, sum(if(defective AND opb != -1, opb, 0)) AS defect_opb
    FROM judged GROUP BY fp_year, seller HAVING defects > 0
)
SELECT fp_year,
    (row_number() OVER (PARTITION BY fp_year ORDER BY defects DESC, seller))::INT AS place,
    * EXCLUDE (fp_year)
FROM sellers
QUALIFY place <= 10
