SELECT node_key, node_name, gene_name
FROM rxn_node WHERE file_name = 'proteins'
