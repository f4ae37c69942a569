WITH amounts AS (
    SELECT experiment_id, protein_id, sample_name, signal
    FROM (SELECT experiment_id, uniprot_id AS protein_id, min(row_id) AS row_id FROM listed_proteins GROUP BY ALL)
    JOIN intensities USING (experiment_id, row_id) WHERE signal IS NOT NULL
),
levels AS (
    SELECT experiment_id, metabolite_id, sample_name, height
    FROM (SELECT experiment_id, folded_name, min(row_id) AS row_id FROM confident GROUP BY ALL)
    JOIN reactants USING (folded_name) JOIN heights USING (row_id)
),
partnered AS MATERIALIZED (
    FROM (SELECT DISTINCT protein_id, metabolite_id FROM catalysts JOIN roles USING (reaction_id))
    JOIN amounts USING (protein_id)
)
SELECT experiment_id, protein_id, metabolite_id, count(*)::INTEGER AS n_samples,
       CASE WHEN min(signal) < max(signal) AND min(height) < max(height) THEN corr(log2(signal), log2(height)) END
           AS correlation
FROM partnered JOIN levels USING (experiment_id, metabolite_id, sample_name)
GROUP BY ALL HAVING n_samples >= 4
