-- Every path in use, taken apart.
WITH all_paths AS (
    SELECT src_path FROM static_raw UNION SELECT src_path FROM monthly_raw
    UNION SELECT src_path FROM static_updates UNION SELECT src_path FROM monthly_updates
    UNION SELECT src_path FROM release_lines UNION SELECT src_path FROM source_files
)
SELECT
    src_path,
    string_split(src_path, '/')[-1] AS file_name,
    left(src_path, length(src_path) - length(file_name)) AS folder,
    strpos(file_name, '.txt') AS suffix_at,
    if(suffix_at > 6, substr(file_name, suffix_at - 6, 6), '') AS quarter,
    if(strpos(file_name, 'time') > 1, 'monthly', 'static') AS kind,
    folder || quarter AS batch
FROM all_paths
