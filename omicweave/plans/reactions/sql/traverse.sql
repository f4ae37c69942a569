SELECT a.pathway_id, a.reaction_id, b.protein_id, c.reaction_id AS next_reaction_id, d.pathway_id AS next_pathway_id
FROM steps a
JOIN catalysts b ON b.reaction_id = a.reaction_id
JOIN catalysts c ON c.protein_id = b.protein_id
JOIN steps d ON d.reaction_id = c.reaction_id
