SELECT experiment_id, row_ordinal, list_name, token_position, token
FROM tokens JOIN (
    SELECT row_id, row_number() OVER (PARTITION BY experiment_id ORDER BY row_id) - 1 AS row_ordinal
    FROM protein_groups
) USING (row_id)
