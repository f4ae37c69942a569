SELECT node_key, class_source_id, class_level_name, class_name, class_source
FROM met_node WHERE file_name = 'metabolite_class'
