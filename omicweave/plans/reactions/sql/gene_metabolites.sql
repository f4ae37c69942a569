SELECT gene_name, metabolite_id, count(DISTINCT reaction_id) AS n_reactions,
       count(DISTINCT reaction_id) FILTER (role = 'substrate') AS n_consuming,
       count(DISTINCT reaction_id) FILTER (role = 'product') AS n_producing
FROM rxn_node JOIN catalysts ON protein_id = node_key JOIN roles USING (reaction_id)
WHERE gene_name != ''
GROUP BY ALL
