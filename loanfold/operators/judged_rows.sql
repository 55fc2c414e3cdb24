-- Every raw row twice, with its cleaned and with its checked values in the map v.
WITH collected AS (
    SELECT
        layout, source, row_no, src_path,
        map_from_entries(list((field, cleaned))) AS cleaned,
        map_from_entries(list((field, checked))) AS checked,
        coalesce(list(field ORDER BY pos) FILTER (failed), []) AS failed_fields
    FROM judged_cells
    GROUP BY ALL
)
SELECT layout, source, row_no, src_path, batch, failed_fields, form, v
FROM (UNPIVOT collected ON cleaned, checked INTO NAME form VALUE v) JOIN path_parts USING (src_path)
