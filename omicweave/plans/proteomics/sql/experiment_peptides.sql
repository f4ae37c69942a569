SELECT DISTINCT peptide_sequence, experiment_id FROM listed_peptides
