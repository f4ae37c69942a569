SELECT node_key, experiment_desc, mass_spec, chromatography
FROM met_node WHERE file_name = 'experiments'
