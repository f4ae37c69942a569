SELECT experiment_id, average_rt_min, average_mz, metabolite_name, adduct_type, post_curation_result, formula, inchikey
FROM confident WHERE ion_mode IN ('Positive', 'Negative')
