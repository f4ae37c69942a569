SELECT node_key
FROM met_node WHERE file_name = 'metabolites'
