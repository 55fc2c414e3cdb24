WITH counts AS (
    SELECT field, month, count(*) AS n_rows, count(*) FILTER (failed) AS n_fail
    FROM keyed_cells
    SEMI JOIN (SELECT * FROM keyed_cells WHERE field = 'month' AND NOT failed)
        USING (layout, row_no)
    GROUP BY ALL
)
SELECT now.*, now.n_fail / now.n_rows AS fail_rate,
    sum(past.n_fail) / sum(past.n_rows) AS baseline_rate,
    (now.n_fail >= 5 AND now.n_fail * sum(past.n_rows) > 5 * sum(past.n_fail) * now.n_rows) IS TRUE
        AS spike
FROM counts now
LEFT JOIN counts past
    ON past.field = now.field AND date_diff('month', past.month, now.month) BETWEEN 1 AND 12
GROUP BY now.field, now.month, now.n_rows, now.n_fail
