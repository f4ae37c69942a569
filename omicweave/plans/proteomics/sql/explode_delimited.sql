SELECT row_id, token_position, uniprot_id FROM listed_proteins
