SELECT x.node_key AS experiment_id, x.mass_spec, s.sample_condition, s.ion_mode, count(s.node_key) AS n_samples,
       count(DISTINCT s.replicate) AS n_replicates
FROM met_node x
LEFT JOIN edge e ON e.file_name = 'part_of' AND dst_key = x.node_key
LEFT JOIN met_node s ON s.file_name = 'samples' AND s.node_key = src_key
WHERE x.file_name = 'experiments'
GROUP BY ALL
