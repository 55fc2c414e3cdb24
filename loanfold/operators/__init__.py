"""DataFrame operators for validation, per-loan aggregation, the loan table and skew handling."""
