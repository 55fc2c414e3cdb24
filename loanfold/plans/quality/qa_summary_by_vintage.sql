SELECT vintage, field, count(*) AS loans_failing, sum(cnt_fail)::BIGINT AS failures,
    count(*) FILTER (list_contains(all_fail, field)) AS loans_all_fail,
    count(*) / max(loans) AS failing_share
FROM (SELECT vintage, all_fail, unnest(qa, recursive := true) FROM loan_rows)
JOIN (SELECT vintage, count(*) AS loans FROM loan_rows GROUP BY ALL) USING (vintage)
GROUP BY ALL
