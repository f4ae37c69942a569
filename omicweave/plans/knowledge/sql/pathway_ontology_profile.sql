WITH tagged AS (
    SELECT metabolite_id, node_key AS ontology_id, ontology_type,
           count(*) OVER (PARTITION BY node_key) / (SELECT count(*) FROM met_node WHERE file_name = 'metabolites')
               AS overall_share
    FROM described_by WHERE file_name = 'ontology'
)
SELECT pathway_id, ontology_id, ontology_type, count(*) AS n_metabolites,
       count(*) / max(n_members) / max(overall_share) AS lift
FROM members JOIN tagged USING (metabolite_id)
GROUP BY ALL
