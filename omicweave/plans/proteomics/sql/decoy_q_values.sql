WITH rates AS (
    SELECT row_id, experiment_id, score, starts_with(protein_ids, 'REV__') AS is_decoy,
           count(*) FILTER (is_decoy) OVER as_good AS decoys, count(*) FILTER (NOT is_decoy) OVER as_good AS targets
    FROM protein_groups WHERE isfinite(score) AND protein_ids NOT IN (FROM missing)
    WINDOW as_good AS (PARTITION BY experiment_id ORDER BY score DESC)
)
SELECT row_id, experiment_id, score, is_decoy,
       min(IF(decoys >= targets, 1, decoys / targets)) OVER (PARTITION BY experiment_id ORDER BY score) AS q_value
FROM rates
