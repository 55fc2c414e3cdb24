WITH reports AS (
    SELECT src_path, ln_id, servicer, NULL AS sent_at, NULL AS update_id FROM static_raw
    UNION ALL SELECT src_path, ln_id, servicer, sent_at, update_id FROM static_updates
), trimmed AS (
    SELECT batch, coalesce(trim(ln_id, ' '), '') AS ln_id,
        coalesce(trim(servicer, ' '), '') AS servicer, sent_at, update_id
    FROM reports JOIN path_parts USING (src_path)
), counted AS (
    SELECT * FROM trimmed
    QUALIFY row_number() OVER (
        PARTITION BY batch, ln_id, sent_at ORDER BY update_id DESC, servicer DESC) = 1
), changes AS (
    SELECT * FROM counted
    QUALIFY servicer IS DISTINCT FROM lag(servicer) OVER (
        PARTITION BY batch, ln_id ORDER BY sent_at NULLS FIRST)
)
SELECT batch, ln_id, (row_number() OVER loan)::INT AS period_no, servicer, sent_at AS valid_from,
    lead(sent_at) OVER loan AS valid_to
FROM changes
WINDOW loan AS (PARTITION BY batch, ln_id ORDER BY sent_at NULLS FIRST)
