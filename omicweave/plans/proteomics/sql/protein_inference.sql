SELECT experiment_id, uniprot_id, peptide_sequence FROM inference
