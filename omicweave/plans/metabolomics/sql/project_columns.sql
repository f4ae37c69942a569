SELECT average_rt_min, average_mz, metabolite_name, adduct_type, post_curation_result, formula, inchikey
FROM alignments
