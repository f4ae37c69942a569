SELECT row_id, uniprot_id, lfq_intensity, sample_name FROM quantification
