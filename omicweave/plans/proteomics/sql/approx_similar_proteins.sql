WITH has AS (
    SELECT uniprot_id, peptide_sequence, count(*) OVER (PARTITION BY uniprot_id) AS size
    FROM (SELECT DISTINCT uniprot_id, peptide_sequence FROM evidence)
)
SELECT a.uniprot_id AS protein_a, b.uniprot_id AS protein_b, count(*) AS n_shared,
       a.size + b.size - n_shared AS n_union, n_shared / n_union AS jaccard
FROM has a JOIN has b USING (peptide_sequence) WHERE a.uniprot_id < b.uniprot_id
GROUP BY a.uniprot_id, b.uniprot_id, a.size, b.size HAVING 5 * n_shared >= 4 * n_union
