-- One row per cell of every raw table. A redelivered update counts once.
WITH static_side AS MATERIALIZED (
    SELECT 'raw' AS source, row_number() OVER () AS row_no, * FROM static_raw
    UNION ALL SELECT DISTINCT 'feed', * EXCLUDE (sent_at) FROM static_updates
), monthly_side AS MATERIALIZED (
    SELECT 'raw' AS source, row_number() OVER () AS row_no, * FROM monthly_raw
    UNION ALL SELECT DISTINCT 'feed', * EXCLUDE (sent_at, op) FROM monthly_updates
)
SELECT 'static' AS layout, source, row_no, src_path, field, raw_text
FROM static_side
UNPIVOT INCLUDE NULLS (raw_text FOR field IN (COLUMNS(* EXCLUDE (source, row_no, src_path))))
UNION ALL
SELECT 'monthly', source, row_no, src_path, field, raw_text
FROM monthly_side
UNPIVOT INCLUDE NULLS (raw_text FOR field IN (COLUMNS(* EXCLUDE (source, row_no, src_path))))
UNION ALL
SELECT layout, 'release', line_id, src_path, field, fields[pos + 1]
FROM parsed_lines JOIN field_specs USING (layout)
WHERE verdict = 'ok'
