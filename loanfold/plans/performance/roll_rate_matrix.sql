SELECT year(month)::INT AS report_year, status AS from_status, next.status AS to_status,
    count(*) AS moves, coalesce(sum(upb), 0) AS upb_total,
    count(*) / sum(count(*)) OVER (PARTITION BY report_year, from_status) AS share
FROM month_pairs
WHERE next.n IS NOT NULL AND status NOT IN ('prepaid', 'liquidated', 'removed')
GROUP BY report_year, from_status, to_status
