WITH winners AS (
    SELECT * FROM feed_rows
    WHERE form = 'cleaned' AND NOT list_contains(failed, 'month')
    QUALIFY row_number() OVER (
        PARTITION BY batch, ln_id, month ORDER BY sent_at DESC, update_id DESC) = 1
)
SELECT NULL::BIGINT AS update_id, * EXCLUDE (failed)
FROM cleaned_monthly ANTI JOIN winners USING (batch, ln_id, month)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at, op, form, failed) FROM winners WHERE op != 'D'
