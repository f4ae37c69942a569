SELECT experiment_id, reaction_id, list_sort(list(DISTINCT protein_id)) AS protein_ids,
       list_sort(list(DISTINCT metabolite_id)) AS metabolite_ids
FROM listed_proteins
JOIN catalysts ON protein_id = nullif(uniprot_id, '')
JOIN roles USING (reaction_id)
JOIN reactants USING (metabolite_id)
SEMI JOIN confident USING (experiment_id, folded_name)
GROUP BY ALL
