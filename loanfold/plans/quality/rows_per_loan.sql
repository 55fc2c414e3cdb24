-- Each loan's number of rows in the static (s) and the monthly (m) files.
SELECT batch, coalesce(trim(id, ' '), '') AS ln_id,
    count(*) FILTER (is_static) AS s, count(*) FILTER (NOT is_static) AS m
FROM (
    SELECT src_path, ln_id AS id, true AS is_static FROM static_raw
    UNION ALL SELECT src_path, ln_id, false FROM monthly_raw
) JOIN path_parts USING (src_path)
GROUP BY ALL
