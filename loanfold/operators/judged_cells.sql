-- Every cell with its status, and its cleaned and checked value as text, as of 2024-06-30.
WITH trimmed AS (
    SELECT *, coalesce(trim(raw_text, ' '), '') AS cell FROM raw_cells
), typed AS (
    SELECT
        *,
        CASE
            WHEN kind = 'int' AND regexp_full_match(cell, '[+-]?[0-9]+')
                THEN try_cast(cell AS INT)::DOUBLE
            WHEN kind = 'float'
                AND regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN coalesce(try_cast(cell AS FLOAT), 'inf')::DOUBLE
            WHEN kind = 'date' AND regexp_full_match(cell, '[0-9]{6}')
                AND cell[1:4] > '0000' AND cell[5:6] BETWEEN '01' AND '12'
                THEN cell::DOUBLE
        END AS number,
        strftime(DATE '2024-06-30' + to_months(months_ahead::INT), '%Y%m')::DOUBLE AS horizon
    FROM (SELECT DISTINCT layout, field, cell FROM trimmed) JOIN field_specs USING (layout, field)
), judged AS (
    SELECT
        layout, field, cell, pos, kind, number,
        CASE
            WHEN cell = '' AND default_text IS NOT NULL THEN 'default'
            WHEN kind = 'text' THEN 'pass'
            WHEN kind = 'code' THEN if(listed.code IS NULL, 'value_fail', 'pass')
            WHEN number IS NULL THEN 'type_fail'
            WHEN number < lo OR number > hi OR number > horizon OR isinf(number) THEN 'value_fail'
            ELSE 'pass'
        END AS status,
        status LIKE '%fail' AS failed,
        CASE
            WHEN failed THEN missing_text
            WHEN status = 'default' THEN default_text
            WHEN kind = 'date' THEN cell[1:4] || '-' || cell[5:6] || '-01'
            ELSE cell
        END AS cleaned,
        if(failed OR kind = 'date' AND cleaned = '1970-01-01', NULL, cleaned) AS checked
    FROM typed
    LEFT JOIN (SELECT DISTINCT * FROM field_levels) listed
        ON listed.spec_id = typed.spec_id AND listed.code = cell
)
SELECT * FROM trimmed JOIN judged USING (layout, field, cell)
