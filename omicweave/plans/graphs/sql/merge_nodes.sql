SELECT file_name, node_key, node_name, chemical_formula, molecular_weight, gene_name FROM rxn_node
