SELECT inchikey, row_id, entry_id, ion_mode, chebi_id
FROM ranked_library JOIN crosswalk USING (inchikey) WHERE average_rank = 1
