SELECT chebi_id, inchikey FROM crosswalk
