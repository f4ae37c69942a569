SELECT node_key, node_name, chemical_formula, molecular_weight
FROM rxn_node WHERE file_name = 'metabolites'
