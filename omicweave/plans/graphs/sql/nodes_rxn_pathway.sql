SELECT node_key, node_name
FROM rxn_node WHERE file_name = 'pathways'
