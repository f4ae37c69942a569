SELECT node_key, sample_file, sample_condition, replicate, ion_mode
FROM met_node WHERE file_name = 'samples'
