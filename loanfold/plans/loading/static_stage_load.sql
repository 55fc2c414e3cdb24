SELECT * EXCLUDE (batch, failed) FROM cleaned_static
