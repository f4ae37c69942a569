SELECT experiment_id, sample_name, row_number() OVER (run ORDER BY signal DESC, row_id)::INTEGER AS abundance_rank,
       row_id, protein_ids, lfq_intensity, signal / sum(signal) OVER run AS share
FROM intensities
WHERE signal IS NOT NULL AND protein_ids NOT IN (FROM missing) AND protein_ids[:5] NOT IN ('REV__', 'CON__')
WINDOW run AS (PARTITION BY experiment_id, sample_name)
QUALIFY abundance_rank <= 10
