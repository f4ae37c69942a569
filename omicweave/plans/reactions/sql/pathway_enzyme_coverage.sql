SELECT node_key AS pathway_id, count(DISTINCT reaction_id) AS n_reactions,
       count(DISTINCT reaction_id) FILTER (protein_id IS NOT NULL) AS n_catalysed,
       count(DISTINCT protein_id) AS n_proteins, n_catalysed / nullif(n_reactions, 0) AS coverage,
       list_sort(list_distinct(list(IF(protein_id IS NULL, reaction_id, NULL)))) AS holes
FROM rxn_node LEFT JOIN steps ON steps.pathway_id = node_key LEFT JOIN catalysts USING (reaction_id)
WHERE file_name = 'pathways'
GROUP BY node_key
