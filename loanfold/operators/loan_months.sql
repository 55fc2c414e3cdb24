-- One row per loan and month, with each field's greatest checked value. n numbers the months.
WITH merged AS (
    SELECT
        batch, ln_id, month,
        max(COLUMNS(* EXCLUDE (source, form, row_no, batch, ln_id, month, failed, qa_monthly)))
    FROM monthly_rows
    WHERE source = 'raw' AND form = 'checked' AND month IS NOT NULL
    GROUP BY batch, ln_id, month
)
SELECT
    *,
    year(month) * 12 + month(month) AS n,
    (dq >= 3 OR reo = 'Y' OR zb IN ('02', '03', '09')) IS TRUE AS in_default,
    CASE
        WHEN zb = '01' THEN 'prepaid'
        WHEN zb IN ('02', '03', '09') THEN 'liquidated'
        WHEN zb IN ('15', '96') THEN 'removed'
        WHEN reo = 'Y' THEN 'reo'
        WHEN dq IS NULL THEN 'unknown'
        ELSE ['current', 'd30', 'd60', 'd90'][least(dq, 3) + 1]
    END AS status
FROM merged
