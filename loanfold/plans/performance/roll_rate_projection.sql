WITH RECURSIVE statuses AS (
    SELECT unnest(['current', 'd30', 'd60', 'd90', 'reo', 'prepaid', 'liquidated', 'removed'])
        AS status
), observed AS (
    SELECT status AS origin, next.status AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY origin) AS chance
    FROM month_pairs
    WHERE status IN ('current', 'd30', 'd60', 'd90', 'reo') AND next.status != 'unknown'
    GROUP BY origin, target
), chances AS (
    SELECT * FROM observed
    UNION ALL SELECT status, status, if(status IN (SELECT origin FROM observed), 0, 1) FROM statuses
), latest AS (
    SELECT arg_max(status, n) AS status, ln_id FROM loan_months
    WHERE status != 'unknown' GROUP BY batch, ln_id
), projection AS (
    SELECT 0 AS step, status,
        if(status IN ('prepaid', 'liquidated', 'removed'), 0, count(ln_id))::DOUBLE
            AS expected_loans
    FROM statuses LEFT JOIN latest USING (status) GROUP BY status
    UNION ALL
    SELECT step + 1, target, sum(expected_loans * chance)
    FROM projection JOIN chances ON origin = status WHERE step < 60 GROUP BY step, target
)
SELECT * FROM projection
