SELECT node_key, synonym_text
FROM met_node WHERE file_name = 'synonyms'
