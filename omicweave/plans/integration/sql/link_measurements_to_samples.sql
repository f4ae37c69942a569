WITH samples AS (
    SELECT node_key AS sample_id, dst_key AS experiment_id, ion_mode,
           CASE sample_condition WHEN 'control' THEN 'ctrl_' WHEN 'treated' THEN 'treat_' END || replicate AS sample_name
    FROM edge e JOIN met_node n ON e.file_name = 'part_of' AND n.file_name = 'samples' AND node_key = src_key
)
SELECT * EXCLUDE (row_id) FROM (
    SELECT 'QUANTIFICATION' AS edge_type, sample_id, uniprot_id AS target_id, experiment_id, signal AS abundance, row_id
    FROM samples JOIN intensities USING (experiment_id, sample_name) JOIN listed_proteins USING (row_id, experiment_id)
    WHERE signal IS NOT NULL AND uniprot_id IN (SELECT node_key FROM rxn_node WHERE file_name = 'proteins')
    UNION ALL
    SELECT 'DETECTED', sample_id, metabolite_id, experiment_id, height, c.row_id
    FROM samples JOIN confident c USING (experiment_id, ion_mode) JOIN heights USING (row_id, sample_name)
    JOIN described_by d ON d.file_name = 'chem_props' AND d.inchi_key = c.inchikey
)
QUALIFY row_number() OVER (PARTITION BY edge_type, sample_id, target_id ORDER BY row_id) = 1
