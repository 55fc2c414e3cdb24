SELECT layout, src_path, ln_id, month, field, raw_text, status FROM keyed_cells WHERE failed
