WITH RECURSIVE reached(metabolite_id, distance, source_id) USING KEY (metabolite_id) AS (
    SELECT DISTINCT metabolite_id, 0, metabolite_id
    FROM roles JOIN catalysts USING (reaction_id) JOIN rxn_node ON node_key = protein_id
    WHERE gene_name = 'vuxA' AND role = 'product' AND metabolite_id NOT IN (FROM currency)
    UNION ALL
    SELECT dst, min(distance) + 1, min(source_id)
    FROM reached JOIN specific_conversions ON src = metabolite_id
    WHERE dst NOT IN (SELECT metabolite_id FROM recurring.reached)
    GROUP BY dst
)
SELECT metabolite_id, distance, source_id FROM reached
