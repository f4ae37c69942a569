SELECT experiment_id, average_rt_min, average_mz, metabolite_name, adduct_type, post_curation_result, formula,
       inchikey, chebi_id
FROM confident LEFT JOIN crosswalk USING (inchikey)
