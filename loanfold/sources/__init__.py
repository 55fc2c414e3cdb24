"""Table storage and readers for releases, specs and feeds."""
