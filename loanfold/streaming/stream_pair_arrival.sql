WITH lines AS (
    SELECT batch,
        count(*) FILTER (verdict = 'ok' AND layout = 'static') AS static_lines,
        count(*) FILTER (verdict = 'ok' AND layout = 'monthly') AS monthly_lines,
        count(*) FILTER (verdict != 'ok') AS bad_lines
    FROM parsed_lines GROUP BY batch
), loaded AS (
    SELECT batch, count(DISTINCT s.row_no) AS loans, count(*) AS months
    FROM static_rows s JOIN monthly_rows USING (source, form, batch, ln_id)
    WHERE source = 'release' AND form = 'cleaned'
    GROUP BY batch
)
SELECT batch, if(static_lines > 0 AND monthly_lines > 0, 'loaded', 'waiting') AS status,
    static_lines, monthly_lines, bad_lines, coalesce(loans, 0) AS loans,
        coalesce(months, 0) AS months
FROM lines LEFT JOIN loaded USING (batch)
