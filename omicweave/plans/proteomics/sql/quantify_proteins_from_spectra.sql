WITH regrouped AS (
    SELECT experiment_id, peptides, list_sort(list(uniprot_id)) AS protein_ids
    FROM (SELECT experiment_id, uniprot_id, list_sort(list(DISTINCT peptide_sequence)) AS peptides
          FROM evidence GROUP BY ALL)
    GROUP BY ALL
),
accepted AS (
    FROM peptide_matches WHERE error_probability BETWEEN 0 AND 1
    QUALIFY avg(error_probability) OVER (PARTITION BY experiment_id ORDER BY error_probability) < 0.010000001
),
claimed AS (
    SELECT row_id, experiment_id, sample_name, protein_ids, count(*) OVER (PARTITION BY row_id) AS n_groups
    FROM accepted JOIN (SELECT experiment_id, protein_ids, unnest(peptides) AS peptide_sequence FROM regrouped)
    USING (experiment_id, peptide_sequence)
    WHERE sample_name IS NOT NULL
),
weighed AS (
    SELECT *, count_if(n_groups = 1) OVER (PARTITION BY experiment_id, sample_name, protein_ids[1]) AS weight
    FROM claimed
)
SELECT experiment_id, sample_name, protein_ids[1] AS group_id, protein_ids, max(weight)::BIGINT AS n_unique,
       count_if(n_groups > 1)::BIGINT AS n_shared, sum(IF(total > 0, weight / total, 1 / n_groups)) AS spectral_count
FROM (SELECT *, sum(weight) OVER (PARTITION BY row_id) AS total FROM weighed)
GROUP BY ALL
