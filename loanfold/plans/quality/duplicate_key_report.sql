WITH repeated AS (
    SELECT *, CASE kind WHEN 'int' THEN cleaned::INT::VARCHAR
        WHEN 'float' THEN (cleaned::FLOAT + 0)::VARCHAR ELSE cleaned END AS content
    FROM keyed_cells
    QUALIFY count(*) OVER (PARTITION BY layout, batch, ln_id, month, field) > 1
), by_row AS (
    SELECT layout, batch, ln_id, month, row_no, list(content ORDER BY pos) AS version
    FROM repeated GROUP BY ALL
), by_field AS (
    SELECT layout, batch, ln_id, month, field, pos, count(DISTINCT content) > 1 AS differs
    FROM repeated GROUP BY ALL
)
SELECT *
FROM (
    SELECT layout, batch, ln_id, month, count(*) AS n_rows, count(DISTINCT version) AS n_versions
    FROM by_row GROUP BY ALL
) JOIN (
    SELECT layout, batch, ln_id, month,
        coalesce(list(field ORDER BY pos) FILTER (differs), []) AS differing
    FROM by_field GROUP BY ALL
) USING (layout, batch, ln_id, month)
