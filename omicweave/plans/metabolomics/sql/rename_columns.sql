SELECT structure_id, compound_id AS chebi_id, structure_text AS inchikey, structure_type, dimensions
FROM structures WHERE structure_type = 'InChIKey'
