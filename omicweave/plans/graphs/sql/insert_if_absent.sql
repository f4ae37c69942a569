SELECT file_name, node_key, load_no, node_name
FROM rxn_nodes SEMI JOIN rxn_node USING (file_name, node_key)
QUALIFY row_number() OVER (PARTITION BY file_name, node_key ORDER BY load_no != 1, row_id) = 1
