SELECT node_key, source_id, pathway_type, pathway_category, pathway_name
FROM met_node WHERE file_name = 'pathways'
