SELECT rxn_metabolite_id, metabolite_id,
       EXISTS (FROM described_by d WHERE d.metabolite_id = l.metabolite_id AND file_name = 'chem_props'
                                     AND mol_formula = nullif(chemical_formula, '')) AS formula_agrees,
       count(*) OVER (PARTITION BY rxn_metabolite_id) AS n_candidates
FROM (
    SELECT DISTINCT r.metabolite_id AS rxn_metabolite_id, d.metabolite_id, chemical_formula
    FROM reactants r JOIN described_by d ON folded_name = lower(trim(
        CASE d.file_name WHEN 'synonyms' THEN synonym_text WHEN 'chem_props' THEN common_name END, ' '))
) l
