SELECT DISTINCT 'MAXQUANT' AS edge_type, experiment_id AS src_key, peptide_sequence AS dst_key,
       NULL::DOUBLE AS lfq_intensity
FROM listed_peptides WHERE peptide_sequence != ''
UNION ALL
SELECT DISTINCT 'INFERENCE', peptide_sequence, uniprot_id, NULL FROM evidence
UNION ALL
SELECT 'QUANTIFICATION', experiment_id || '/' || sample_name, uniprot_id, first(lfq_intensity ORDER BY row_id)
FROM quantification WHERE uniprot_id != '' GROUP BY ALL
