SELECT row_id, entry_id, inchikey, ion_mode, average_rank FROM ranked_library
