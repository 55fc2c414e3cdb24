WITH RECURSIVE walks AS (
    SELECT batch, ln_id, [[batch, ln_id]] AS path, false AS looped FROM loan_terms
    UNION ALL
    SELECT w.batch, w.ln_id, list_append(path, [prior.batch, prior.ln_id]),
        list_contains(path, [prior.batch, prior.ln_id])
    FROM walks w JOIN prior_loans p ON path[-1] = [p.batch, p.ln_id]
    WHERE NOT looped
)
SELECT batch, ln_id, if(looped, NULL, path[-1][1]) AS root_batch,
    if(looped, NULL, path[-1][2]) AS root_ln_id, if(looped, NULL, len(path) - 1)::INT AS depth,
        looped
FROM walks
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY batch, ln_id)
