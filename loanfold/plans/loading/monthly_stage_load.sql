SELECT * EXCLUDE (batch, failed) FROM cleaned_monthly
