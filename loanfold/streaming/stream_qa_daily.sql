SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, field, count(*) AS n_updates,
    count(*) FILTER (c.failed) AS n_fail, n_fail / n_updates AS fail_rate
FROM judged_cells c JOIN feed_rows ON update_id = row_no
WHERE source = 'feed' AND layout = 'monthly' AND form = 'cleaned' AND op != 'D'
GROUP BY sent_day, field
