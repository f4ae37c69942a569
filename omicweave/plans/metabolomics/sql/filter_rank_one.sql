SELECT row_id, entry_id, inchikey, ion_mode FROM ranked_library WHERE average_rank = 1
