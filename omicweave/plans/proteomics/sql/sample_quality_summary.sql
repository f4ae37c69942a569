SELECT experiment_id, sample_name, count(signal) AS n_measured, count(*) FILTER (lfq_intensity = 0) AS n_zero,
       count(*) - n_measured - n_zero AS n_invalid, median(signal) AS median_intensity,
       coalesce(sum(signal) FILTER (starts_with(protein_ids, 'CON__')), 0) / sum(signal) AS contaminant_share
FROM intensities GROUP BY experiment_id, sample_name
