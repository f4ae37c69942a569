SELECT node_key, inchi, inchi_key, inchi_key_prefix, iso_smiles, mw, monoisotop_mass, common_name, mol_formula
FROM met_node WHERE file_name = 'chem_props'
