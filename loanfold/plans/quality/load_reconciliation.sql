SELECT
    batch,
    sum(s)::BIGINT AS static_rows,
    sum(m)::BIGINT AS monthly_rows,
    count(*) FILTER (s > 0 AND m > 0) AS matched_loans,
    count(*) FILTER (m = 0) AS static_only_loans,
    count(*) FILTER (s = 0) AS monthly_only_loans,
    sum(if(s = 0, m, 0))::BIGINT AS dropped_monthly_rows,
    sum(if(m > 0, s, 0))::BIGINT AS table_rows,
    sum(s * m)::BIGINT AS table_entries
FROM rows_per_loan
GROUP BY ALL
