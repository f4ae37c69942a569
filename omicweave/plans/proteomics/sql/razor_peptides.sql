WITH sizes AS (SELECT row_id, count(DISTINCT peptide_sequence) AS size FROM evidence GROUP BY ALL),
leaders AS (
    SELECT row_id, first(uniprot_id ORDER BY token_position) AS leader
    FROM listed_proteins WHERE uniprot_id != '' GROUP BY ALL
)
SELECT experiment_id, peptide_sequence, count(DISTINCT row_id) AS n_groups, count(DISTINCT uniprot_id) AS n_proteins,
       first(row_id ORDER BY size DESC, row_id) AS razor_row_id,
       first(leader ORDER BY size DESC, row_id) AS leading_protein
FROM evidence JOIN sizes USING (row_id) JOIN leaders USING (row_id)
GROUP BY ALL
