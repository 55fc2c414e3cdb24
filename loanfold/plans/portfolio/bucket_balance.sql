SELECT bucket, count(ln_id) AS loans,
    loans / nullif((SELECT count(*) FROM loan_outcomes), 0) AS loan_share,
    avg(nullif(fico, -1)) AS mean_fico, avg(nullif(opb, -1)) AS mean_opb,
    avg(serious::INT) AS serious_share
FROM (SELECT unnest(range(20))::INT AS bucket) LEFT JOIN loan_outcomes USING (bucket)
GROUP BY bucket
