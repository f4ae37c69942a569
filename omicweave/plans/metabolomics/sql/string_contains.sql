SELECT row_id, metabolite_name, inchikey, contains(metabolite_name, 'w/o MS2') AS lacks_fragments FROM alignments
