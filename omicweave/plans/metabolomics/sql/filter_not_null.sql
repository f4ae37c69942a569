SELECT row_id, metabolite_name, inchikey FROM alignments WHERE inchikey NOT IN (FROM missing)
