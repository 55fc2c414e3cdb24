SELECT
    layout, src_path, field,
    count(*) FILTER (status = 'pass') AS n_pass,
    count(*) FILTER (status = 'default') AS n_default,
    count(*) FILTER (status = 'type_fail') AS n_type_fail,
    count(*) FILTER (status = 'value_fail') AS n_value_fail
FROM keyed_cells
GROUP BY ALL
