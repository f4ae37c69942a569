WITH involved AS (FROM steps JOIN roles USING (reaction_id))
SELECT pathway_id, a.reaction_id AS from_reaction_id, b.reaction_id AS to_reaction_id,
       list_sort(list(metabolite_id)) AS metabolite_ids
FROM involved a JOIN involved b USING (pathway_id, metabolite_id)
WHERE a.role = 'product' AND b.role = 'substrate' AND a.reaction_id != b.reaction_id
GROUP BY ALL
