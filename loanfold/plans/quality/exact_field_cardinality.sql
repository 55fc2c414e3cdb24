-- The true figures that the sketches estimate.
SELECT layout, field, count(nullif(cell, '')) AS n_filled,
    count(DISTINCT nullif(cell, '')) AS n_distinct
FROM keyed_cells
GROUP BY ALL
