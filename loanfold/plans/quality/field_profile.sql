SELECT layout, field, count(number) AS n, min(number) AS min_value, max(number) AS max_value,
    avg(number) AS mean_value, stddev_samp(number) AS std_dev,
    list_sort(list(number))[(n + 1) // 2] AS median_value
FROM field_specs
LEFT JOIN (SELECT layout, field, number FROM keyed_cells WHERE status = 'pass')
    USING (layout, field)
WHERE kind IN ('int', 'float')
GROUP BY layout, field
