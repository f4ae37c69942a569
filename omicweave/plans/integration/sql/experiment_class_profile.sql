SELECT experiment_id, node_key AS class_id, class_level_name, class_name, count(*) AS n_metabolites,
       count(*) / max(n_hits) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY experiment_id) AS n_hits FROM hits) JOIN described_by USING (metabolite_id)
WHERE file_name = 'metabolite_class'
GROUP BY ALL
