SELECT compound_name, metabolite_id, chemical_formula, molecular_weight
FROM (SELECT DISTINCT compound_name FROM library_compounds WHERE compound_name != '')
LEFT JOIN reactants ON node_name = compound_name
