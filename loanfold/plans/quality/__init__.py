"""Jobs that report source data quality issues and how the load handles them."""
