-- Each distinct monthly update, typed.
SELECT update_id, sent_at, op, monthly_rows.* EXCLUDE (source, row_no)
FROM monthly_rows
JOIN (SELECT DISTINCT update_id, sent_at, op FROM monthly_updates) ON update_id = row_no
WHERE source = 'feed'
