SELECT metabolite_id, common_name, inchi_key, monoisotop_mass,
       coalesce(synonyms, []) AS synonyms, coalesce(classes, []) AS classes,
       (SELECT count(*) FROM edge WHERE file_name = 'contains_metabolite' AND dst_key = metabolite_id) AS n_pathways,
       (SELECT count(*) FROM edge WHERE file_name = 'has_ontology' AND src_key = metabolite_id) AS n_ontology_terms,
       (SELECT count(*) FROM edge WHERE file_name = 'matches_to' AND dst_key = metabolite_id) AS n_features
FROM (SELECT node_key AS metabolite_id FROM met_node WHERE file_name = 'metabolites')
LEFT JOIN (
    SELECT metabolite_id, common_name, inchi_key, monoisotop_mass FROM described_by WHERE file_name = 'chem_props'
    QUALIFY row_number() OVER (PARTITION BY metabolite_id ORDER BY node_key) = 1
) USING (metabolite_id)
LEFT JOIN (
    SELECT metabolite_id,
           list_sort(list_distinct(list(synonym_text) FILTER (file_name = 'synonyms'))) AS synonyms,
           list_sort(list_distinct(list(class_name) FILTER (file_name = 'metabolite_class'))) AS classes
    FROM described_by GROUP BY ALL
) USING (metabolite_id)
