WITH written AS (
    SELECT experiment_id, 'peptide_nodes' AS output_name, [peptide_sequence] AS cells, NULL::DOUBLE AS intensity
    FROM peptide_nodes
    UNION ALL SELECT experiment_id, 'MAXQUANT', [peptide_sequence], NULL FROM peptide_nodes
    UNION ALL SELECT experiment_id, 'INFERENCE', [uniprot_id, peptide_sequence], NULL FROM inference
    UNION ALL
    SELECT experiment_id, 'QUANTIFICATION', [uniprot_id, lfq_intensity::VARCHAR, sample_name], lfq_intensity
    FROM quantification
)
SELECT experiment_id, output_name, count(cells) AS n_rows, count(DISTINCT cells) AS n_distinct,
       sum(intensity) FILTER (isfinite(intensity)) AS intensity_sum
FROM (
    SELECT DISTINCT experiment_id, unnest(['peptide_nodes', 'MAXQUANT', 'INFERENCE', 'QUANTIFICATION']) AS output_name
    FROM protein_groups
) LEFT JOIN written USING (experiment_id, output_name)
GROUP BY ALL
