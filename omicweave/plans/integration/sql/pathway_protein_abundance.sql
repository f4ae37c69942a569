SELECT experiment_id, sample_name, pathway_id, count(*) AS n_groups, sum(signal) AS total_intensity
FROM intensities JOIN (
    SELECT DISTINCT row_id, pathway_id
    FROM listed_proteins JOIN catalysts ON protein_id = nullif(uniprot_id, '') JOIN steps USING (reaction_id)
) USING (row_id)
WHERE signal IS NOT NULL
GROUP BY ALL
