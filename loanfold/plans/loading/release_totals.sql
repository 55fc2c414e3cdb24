-- The control totals of the loan table rows that the release's own lines make.
SELECT batch, count(*) AS loans, sum(months)::BIGINT AS months,
    sum(if(opb = -1, 0, opb)) AS opb_total
FROM static_rows
JOIN (SELECT source, form, batch, ln_id, count(*) AS months FROM monthly_rows GROUP BY ALL)
    USING (source, form, batch, ln_id)
WHERE source = 'release' AND form = 'cleaned'
GROUP BY batch
