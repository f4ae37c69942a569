SELECT DISTINCT peptide_sequence FROM listed_peptides
