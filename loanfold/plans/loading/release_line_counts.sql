-- The lines of each batch of the release.
SELECT
    batch,
    count(*) FILTER (verdict = 'ok' AND layout = 'static') AS static_lines,
    count(*) FILTER (verdict = 'ok' AND layout = 'monthly') AS monthly_lines,
    count(*) FILTER (verdict != 'ok') AS bad_lines
FROM parsed_lines
GROUP BY batch
