WITH winners AS (
    SELECT * FROM feed_rows
    WHERE form = 'cleaned' AND NOT list_contains(failed, 'month')
    QUALIFY row_number() OVER (
        PARTITION BY batch, ln_id, month ORDER BY sent_at DESC, update_id DESC) = 1
)
SELECT batch, ln_id, month, (count(*) OVER loan)::INT AS months_held, update_id, upb, dq, reo, zb
FROM winners
WHERE op != 'D'
WINDOW loan AS (PARTITION BY batch, ln_id)
QUALIFY month = max(month) OVER loan
