SELECT row_id, entry_id, inchikey, ion_mode FROM library
