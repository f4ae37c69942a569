SELECT a.row_id, count(*) OVER (PARTITION BY a.row_id) AS n_candidates, node_key AS feature_id,
       mz.value AS precursor_mz, (average_mz - mz.value) / mz.value * 1e6 AS ppm_error
FROM met_node f
JOIN numbers mz ON mz.text = f.precursor_mz
JOIN numbers rt ON rt.text = f.retention_time
JOIN alignments a ON abs(average_mz - mz.value) <= 1e-5 * mz.value AND abs(average_rt_min - rt.value) <= 2e-1
WHERE file_name = 'features' AND mz.value > 0
QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY abs(average_mz - mz.value), node_key) = 1
