SELECT peptide_id, peptide_sequence, experiment_id FROM peptide_nodes
