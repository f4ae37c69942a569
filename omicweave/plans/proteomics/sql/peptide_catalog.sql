SELECT experiment_id, peptide_id, peptide_sequence FROM peptide_nodes
