SELECT node_key, feature_name, formula, precursor_mz, inchikey, retention_time
FROM met_node WHERE file_name = 'features'
