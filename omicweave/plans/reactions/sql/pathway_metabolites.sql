SELECT pathway_id, metabolite_id, count(DISTINCT reaction_id) AS n_reactions
FROM steps JOIN roles USING (reaction_id) GROUP BY ALL
