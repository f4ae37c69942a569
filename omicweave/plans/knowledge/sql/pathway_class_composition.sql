SELECT pathway_id, node_key AS class_id, class_name, count(*) AS n_metabolites, count(*) / max(n_members) AS share
FROM members JOIN described_by USING (metabolite_id)
WHERE file_name = 'metabolite_class' AND class_level_name = 'super_class'
GROUP BY ALL
