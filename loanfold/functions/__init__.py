"""Row-level expressions: cells, paths, months and loan states."""
