SELECT node_key, common_name, ontology_type, met_count
FROM met_node WHERE file_name = 'ontology'
