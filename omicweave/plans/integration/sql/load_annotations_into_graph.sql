SELECT experiment_id, metabolite_id, c.inchikey, chebi_id, c.ion_mode, average_mz
FROM confident c
JOIN crosswalk USING (inchikey)
JOIN described_by d ON file_name = 'chem_props' AND d.inchi_key = c.inchikey
WHERE experiment_id IN (SELECT node_key FROM met_node WHERE file_name = 'experiments')
QUALIFY row_number() OVER (PARTITION BY experiment_id, metabolite_id ORDER BY c.row_id, chebi_id) = 1
