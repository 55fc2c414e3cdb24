WITH judged AS (
    SELECT batch, ln_id, 'static' AS layout, failed FROM cleaned_static
    UNION ALL SELECT batch, ln_id, 'monthly', failed FROM cleaned_monthly
), matched AS (
    SELECT batch, ln_id, count(*) FILTER (layout = 'monthly') AS months
    FROM judged GROUP BY ALL HAVING count(DISTINCT layout) = 2
), failures AS (
    SELECT batch, ln_id, layout, field, pos, count(*)::INT AS cnt_fail
    FROM (SELECT batch, ln_id, layout, unnest(failed) AS field FROM judged)
    LEFT JOIN field_specs USING (layout, field)
    GROUP BY ALL
)
SELECT
    batch, ln_id,
    coalesce(list(struct_pack(field, cnt_fail) ORDER BY layout DESC, pos NULLS LAST)
        FILTER (cnt_fail > 0), []) AS qa,
    coalesce(list(field ORDER BY layout DESC, pos NULLS LAST)
        FILTER (layout = 'static' OR cnt_fail = months), []) AS all_fail
FROM matched LEFT JOIN failures USING (batch, ln_id)
GROUP BY ALL
