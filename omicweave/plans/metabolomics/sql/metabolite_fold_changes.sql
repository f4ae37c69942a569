SELECT experiment_id, inchikey, row_id, ion_mode,
       avg(height) FILTER (starts_with(sample_name, 'ctrl')) AS mean_ctrl,
       avg(height) FILTER (starts_with(sample_name, 'treat')) AS mean_treat,
       mean_treat / mean_ctrl AS fold_change
FROM confident JOIN heights USING (row_id)
GROUP BY experiment_id, inchikey, row_id, ion_mode
QUALIFY row_number() OVER (PARTITION BY experiment_id, inchikey ORDER BY max(height) DESC, row_id) = 1
