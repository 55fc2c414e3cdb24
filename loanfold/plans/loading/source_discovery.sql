SELECT
    src_path, folder, file_name,
    if(suffix_at > 6, p.quarter, NULL) AS quarter,
    if(suffix_at > 6, p.kind, NULL) AS kind,
    if(src_path LIKE '%excl%', 'N', 'Y') AS standard,
    CASE
        WHEN suffix_at <= 1 THEN 'ignored'
        WHEN suffix_at <= 6 THEN 'bad_name'
        WHEN file_name = max(file_name) OVER (PARTITION BY folder, p.quarter, p.kind) THEN 'chosen'
        ELSE 'shadowed'
    END AS verdict
FROM source_files JOIN path_parts p USING (src_path)
