SELECT f.node_key AS feature_id, pathway_id, f.feature_name, p.pathway_name, count(*) AS n_metabolites,
       list_sort(list_distinct(list(edge_source))) AS edge_sources
FROM edge e
JOIN members ON e.file_name = 'matches_to' AND metabolite_id = dst_key
JOIN met_node f ON f.file_name = 'features' AND f.node_key = src_key
JOIN met_node p ON p.file_name = 'pathways' AND p.node_key = pathway_id
GROUP BY ALL
