WITH versions AS (
    SELECT source, 'static' AS layout, batch, ln_id,
        struct_pack(*COLUMNS(* EXCLUDE (source, row_no, file_static, failed,
            qa_static)))::VARCHAR AS content
    FROM static_rows WHERE form = 'cleaned' AND source != 'feed'
    UNION
    SELECT source, 'monthly', batch, ln_id,
        struct_pack(*COLUMNS(* EXCLUDE (source, row_no, file_monthly, failed, qa_monthly)))::VARCHAR
    FROM monthly_rows WHERE form = 'cleaned' AND source != 'feed'
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY layout, content) = 1 AS alone
    FROM versions
    QUALIFY count(DISTINCT source) OVER (PARTITION BY layout, batch) = 2
)
SELECT layout, batch, ln_id,
    CASE WHEN bool_and(source = 'release') THEN 'added' WHEN bool_and(source = 'raw') THEN 'removed'
        ELSE 'changed' END AS change,
    count(*) FILTER (alone AND source = 'raw') AS only_old,
    count(*) FILTER (alone AND source = 'release') AS only_new
FROM compared
GROUP BY ALL
HAVING bool_or(alone)
