-- The judged cells of the raw tables with the cleaned key of their row.
SELECT *
FROM judged_cells JOIN (
    SELECT layout, source, row_no, batch, v['ln_id'] AS ln_id,
        coalesce(v['month'], '1970-01-01')::DATE AS month
    FROM judged_rows
    WHERE source = 'raw' AND form = 'cleaned'
) USING (layout, source, row_no)
