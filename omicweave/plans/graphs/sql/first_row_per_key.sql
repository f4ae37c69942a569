SELECT file_name, node_key, load_no, row_id, node_name, chemical_formula, molecular_weight, gene_name
FROM rxn_nodes WHERE node_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, node_key ORDER BY row_id) = 1
