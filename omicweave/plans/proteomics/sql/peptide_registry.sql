SELECT row_number() OVER (ORDER BY first_place) - 1 AS peptide_id, peptide_sequence, first_experiment_id,
       n_experiments,
       (SELECT count(DISTINCT uniprot_id) FROM evidence e WHERE e.peptide_sequence = p.peptide_sequence) AS n_proteins
FROM (
    SELECT peptide_sequence, min([row_id, token_position]) AS first_place,
           first(experiment_id ORDER BY row_id) AS first_experiment_id, count(DISTINCT experiment_id) AS n_experiments
    FROM listed_peptides WHERE peptide_sequence != '' GROUP BY ALL
) p
