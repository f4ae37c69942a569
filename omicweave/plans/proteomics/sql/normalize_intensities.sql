WITH medians AS (SELECT experiment_id, sample_name, median(signal) AS middle FROM intensities GROUP BY ALL),
targets AS (SELECT experiment_id, median(middle) AS target FROM medians GROUP BY ALL)
SELECT row_id, experiment_id, sample_name, lfq_intensity, signal * target / middle AS normalized_intensity
FROM intensities JOIN medians USING (experiment_id, sample_name) JOIN targets USING (experiment_id)
WHERE signal IS NOT NULL
