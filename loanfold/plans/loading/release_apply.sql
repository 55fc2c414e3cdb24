WITH replaced AS (
    SELECT * FROM release_line_counts WHERE static_lines > 0 AND monthly_lines > 0
), totals AS (
    SELECT batch, 1 AS run, count(*) AS loans, sum(len(monthly))::BIGINT AS months,
        sum(if(opb = -1, 0, opb)) AS opb_total
    FROM loan_rows ANTI JOIN replaced USING (batch)
    GROUP BY batch
    UNION ALL
    SELECT batch, 2, loans, months, opb_total FROM release_totals
), vanished AS (
    SELECT batch, ln_id FROM loan_rows SEMI JOIN replaced USING (batch)
    EXCEPT (
        SELECT batch, ln_id FROM static_rows WHERE source = 'release'
        INTERSECT SELECT batch, ln_id FROM monthly_rows WHERE source = 'release'
    )
), mentioned AS (
    SELECT batch, ln_id FROM static_rows WHERE source = 'release'
    UNION SELECT batch, ln_id FROM monthly_rows WHERE source = 'release'
    UNION SELECT batch, trim(unnest(regexp_extract_all(line_text, '[^|,"\r]+')), ' ')
    FROM parsed_lines JOIN release_lines USING (line_id) WHERE verdict != 'ok'
), gone AS (
    SELECT vanished.batch,
        count(*) FILTER (mentioned.batch IS NOT NULL AND bad_lines > 0) AS lost, count(*) AS n
    FROM vanished
    JOIN replaced ON replaced.batch = vanished.batch
    LEFT JOIN mentioned ON mentioned.batch = vanished.batch AND mentioned.ln_id = vanished.ln_id
    GROUP BY ALL
)
SELECT
    batch,
    CASE
        WHEN bad_lines IS NULL THEN 'kept'
        WHEN static_lines > 0 AND monthly_lines > 0 THEN 'loaded'
        ELSE 'waiting'
    END AS status,
    run,
    coalesce(static_lines, 0) AS static_lines,
    coalesce(monthly_lines, 0) AS monthly_lines,
    coalesce(bad_lines, 0) AS bad_lines,
    coalesce(loans, 0) AS loans,
    coalesce(months, 0) AS months,
    coalesce(opb_total, 0) AS opb_total,
    coalesce(n - lost, 0) AS withdrawn_loans,
    coalesce(lost, 0) AS lost_loans
FROM totals FULL JOIN release_line_counts USING (batch) LEFT JOIN gone USING (batch)
