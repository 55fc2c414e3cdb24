WITH sent AS (
    SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS day FROM feed_rows
    WHERE form = 'checked' AND month IS NOT NULL
), days AS (
    SELECT month, day AS sent_day, count(*) AS n_updates FROM sent GROUP BY ALL
), known AS (
    SELECT *, (op != 'D' AND zb = '00' AND upb > 0) IS TRUE AS is_open,
        is_open AND (dq >= 3 OR reo = 'Y') AS is_serious
    FROM (SELECT *, unnest([0, 1]) AS days_back FROM days)
    JOIN (
        SELECT batch, ln_id, month, day, sent_at, update_id, op, upb, zb, dq, reo FROM sent
        UNION ALL
        SELECT batch, ln_id, month, NULL, NULL, NULL, 'U', upb, zb, dq, reo FROM loan_months
    ) USING (month)
    WHERE day IS NULL OR day <= sent_day - days_back
    QUALIFY row_number() OVER (
        PARTITION BY month, sent_day, days_back, batch, ln_id
        ORDER BY sent_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT
    month, sent_day, n_updates,
    count(*) FILTER (days_back = 0 AND is_open) AS open_loans,
    coalesce(sum(upb::DOUBLE) FILTER (days_back = 0 AND is_open), 0) AS upb_total,
    count(*) FILTER (days_back = 0 AND is_serious) AS serious_loans,
    open_loans - count(*) FILTER (days_back = 1 AND is_open) AS open_change,
    serious_loans - count(*) FILTER (days_back = 1 AND is_serious) AS serious_change
FROM known
GROUP BY month, sent_day, n_updates
