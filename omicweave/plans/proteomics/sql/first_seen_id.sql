SELECT row_number() OVER (ORDER BY min([row_id, token_position])) - 1 AS protein_no, uniprot_id
FROM listed_proteins GROUP BY uniprot_id
