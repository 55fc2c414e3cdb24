SELECT layout, field, cell AS code, count(*) AS n_rows, count(DISTINCT (batch, ln_id)) AS n_loans,
    min(quarter) AS first_quarter, max(quarter) AS last_quarter
FROM keyed_cells c JOIN path_parts USING (src_path, batch)
WHERE c.kind = 'code' AND failed AND cell != ''
GROUP BY ALL
