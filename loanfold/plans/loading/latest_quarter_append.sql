WITH newest AS (SELECT max(quarter) FROM static_raw JOIN path_parts USING (src_path))
SELECT loan_rows.batch, if(quarter = (FROM newest), 2, 1) AS run, count(*) AS loans,
    sum(len(monthly))::BIGINT AS months, sum(if(opb = -1, 0, opb)) AS opb_total
FROM loan_rows JOIN path_parts ON src_path = file_static
GROUP BY ALL
