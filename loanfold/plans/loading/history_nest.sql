WITH entries AS (
    SELECT batch, ln_id, generate_subscripts(entries, 1) AS place,
        unnest(entries, recursive := true)
    FROM loan_histories
)
SELECT batch, ln_id, list(COLUMNS(* EXCLUDE (batch, ln_id, place)) ORDER BY place) AS 'monthly_\0'
FROM entries
GROUP BY batch, ln_id
