WITH winners AS (
    SELECT s.* EXCLUDE (source, form, row_no), update_id
    FROM static_rows s JOIN static_updates u ON update_id = row_no
    WHERE source = 'feed' AND form = 'cleaned'
    QUALIFY row_number() OVER (PARTITION BY batch, s.ln_id ORDER BY sent_at DESC,
        update_id DESC) = 1
)
SELECT * EXCLUDE (batch, failed) FROM winners
UNION ALL
SELECT * EXCLUDE (batch, failed), NULL FROM cleaned_static ANTI JOIN winners USING (batch, ln_id)
