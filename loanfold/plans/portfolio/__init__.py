"""Reports on the loan table: portfolio composition, credit risk and lenders."""
