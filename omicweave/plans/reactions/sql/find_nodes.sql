SELECT node_key AS protein_id, node_name AS product, gene_name AS gene FROM rxn_node WHERE gene_name = 'vuxA'
