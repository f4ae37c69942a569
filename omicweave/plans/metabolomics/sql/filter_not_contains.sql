SELECT row_id, metabolite_name, inchikey
FROM alignments WHERE metabolite_name NOT IN (FROM missing) AND NOT contains(metabolite_name, 'w/o MS2')
