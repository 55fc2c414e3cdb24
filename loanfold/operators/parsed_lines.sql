-- Every line of the release with its verdict and fields.
WITH lines AS (
    SELECT line_id, src_path, batch, kind AS layout, regexp_replace(line_text, '\r$', '') AS line
    FROM release_lines JOIN path_parts USING (src_path)
), pieces AS (
    SELECT *, regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^"|]*)\|', 1) AS pieces FROM lines
)
SELECT
    line_id, src_path, batch, layout,
    CASE
        WHEN coalesce(trim(line, ' '), '') = '' THEN 'empty'
        WHEN coalesce(array_to_string(pieces, '|'), '') != line THEN 'bad_quote'
        WHEN len(pieces) < if(layout = 'static', 31, 32) THEN 'too_few'
        WHEN len(pieces) > if(layout = 'static', 31, 32) THEN 'too_many'
        ELSE 'ok'
    END AS verdict,
    if(verdict IN ('empty', 'bad_quote'), NULL, len(pieces))::INT AS n_fields,
    if(verdict = 'ok', [if(p[1] = '"', replace(p[2:-2], '""', '"'), p) FOR p IN pieces], NULL)
        AS fields
FROM pieces
