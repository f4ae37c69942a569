SELECT row_id, metabolite_name, inchikey, chebi_id
FROM alignments LEFT JOIN crosswalk USING (inchikey) WHERE inchikey NOT IN (FROM missing)
