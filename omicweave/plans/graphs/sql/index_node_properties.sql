WITH own_names(graph_name, label, property_name, source) AS (
    VALUES ('metabolite', 'Metabolite', 'ramp_id', 'key'), ('metabolite', 'Synonym', 'analyte_synonym_id', 'key'),
           ('metabolite', 'Chem_Props', 'chem_source_id', 'key'), ('metabolite', 'Class', 'metabolite_class_id', 'key'),
           ('metabolite', 'Pathway', 'pathwayRampId', 'key'), ('metabolite', 'Pathway', 'pathwayName', 'name'),
           ('metabolite', 'Ontology', 'rampOntologyId', 'key'),
           ('metabolite', 'Reference_Feature', 'reference_feature_id', 'key'),
           ('metabolite', 'Sample', 'sample_id', 'key'), ('metabolite', 'Experiment', 'experiment_id', 'key'),
           ('reaction', 'Metabolite', 'metaboliteID', 'key'), ('reaction', 'Metabolite', 'name', 'name'),
           ('reaction', 'Reaction', 'reactionID', 'key'), ('reaction', 'Reaction', 'name', 'name'),
           ('reaction', 'Pathway', 'pathwayID', 'key'), ('reaction', 'Pathway', 'name', 'name'),
           ('reaction', 'Protein', 'proteinID', 'key'), ('reaction', 'Protein', 'product', 'name'),
           ('reaction', 'Protein', 'gene', 'gene')
)
SELECT graph_name, label, property_name,
       CASE source WHEN 'key' THEN node_key WHEN 'name' THEN node_name ELSE gene_name END AS property_value,
       list(node_key ORDER BY node_key) AS node_keys, count(*) AS n_nodes
FROM own_names JOIN (
    SELECT 'reaction' AS graph_name, label, node_key, node_name, gene_name FROM rxn_node
    UNION ALL SELECT 'metabolite', label, node_key, pathway_name, NULL FROM met_node
) USING (graph_name, label)
WHERE property_value IS NOT NULL
GROUP BY ALL
