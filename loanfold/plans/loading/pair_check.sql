WITH pairs AS (
    SELECT folder, quarter,
        max(src_path) FILTER (kind = 'static') AS static_path,
        max(src_path) FILTER (kind = 'monthly') AS monthly_path,
        CASE WHEN static_path IS NULL THEN 'no_static' WHEN monthly_path IS NULL THEN 'no_monthly'
            ELSE 'none' END AS problem
    FROM source_files JOIN path_parts USING (src_path)
    WHERE suffix_at > 6
    GROUP BY folder, quarter
)
SELECT *, (row_number() OVER (PARTITION BY folder ORDER BY quarter))::INT AS load_order,
    folder NOT IN (SELECT folder FROM pairs WHERE problem != 'none') AS folder_loadable
FROM pairs
