WITH RECURSIVE
has AS (SELECT DISTINCT experiment_id, uniprot_id, peptide_sequence FROM evidence),
sharing AS (
    SELECT DISTINCT experiment_id, a.uniprot_id AS reached, b.uniprot_id AS next
    FROM has a JOIN has b USING (experiment_id, peptide_sequence)
),
connected(experiment_id, uniprot_id, reached) AS (
    SELECT experiment_id, uniprot_id, uniprot_id FROM has
    UNION
    SELECT experiment_id, uniprot_id, next FROM connected JOIN sharing USING (experiment_id, reached)
),
placed AS (
    SELECT experiment_id, uniprot_id, min(reached) AS cluster_id, count(*) AS n_proteins FROM connected GROUP BY ALL
)
SELECT experiment_id, uniprot_id, cluster_id, n_proteins, n_peptides
FROM placed JOIN (
    SELECT experiment_id, cluster_id, count(DISTINCT peptide_sequence) AS n_peptides
    FROM placed JOIN has USING (experiment_id, uniprot_id) GROUP BY ALL
) USING (experiment_id, cluster_id)
