SELECT * EXCLUDE (op, form, batch, failed) FROM feed_rows WHERE form = 'cleaned' AND op != 'D'
