WITH behind AS (
    SELECT * FROM month_pairs WHERE dq >= 1 OR reo = 'Y'
), last_months AS (
    SELECT * FROM behind WHERE (next.dq >= 1 OR next.reo = 'Y') IS NOT TRUE
), spells AS (
    SELECT b.batch, b.ln_id, min(b.month) AS start_month, l.month AS end_month,
        count(*)::INT AS months, max(b.dq) AS max_dq, l.next.dq AS dq_after,
        list_append(list(b.status), max(l.next.status)) AS seen
    FROM behind b ASOF JOIN last_months l ON b.batch = l.batch AND b.ln_id = l.ln_id AND b.n <= l.n
    GROUP BY ALL
)
SELECT * EXCLUDE (dq_after, seen), CASE
    WHEN list_contains(seen, 'liquidated') THEN 'liquidated'
    WHEN list_contains(seen, 'prepaid') THEN 'prepaid'
    WHEN list_contains(seen, 'removed') THEN 'removed'
    WHEN dq_after = 0 THEN 'cured'
    ELSE 'unresolved'
END AS outcome
FROM spells
