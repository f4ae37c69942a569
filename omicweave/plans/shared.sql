-- Subqueries that the statements in the sql folders share. Unused ones cost nothing.
WITH
missing(token) AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ])
),

-- Delivered files, cut into cells. Lines with bad quoting have null cells.
file_kinds(file_name, mark, header_line) AS (
    VALUES ('proteinGroups.txt', chr(9), 1), ('positive.tsv', chr(9), 5), ('negative.tsv', chr(9), 5),
           ('chem_props.csv', ',', 1), ('metabolite_class.csv', ',', 1)
),
cut_lines AS (
    SELECT row_id, folder, file_name, line_no, line_text, header_line,
           CASE WHEN regexp_full_match(line_text || mark, '(' || cell || ')*') THEN [
               CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END
               FOR raw IN regexp_extract_all(line_text || mark, cell, 1)
           ] END AS cells
    FROM inbox_lines JOIN (
        SELECT *, replace('("(?:[^"]|"")*"|[^"@][^@]*|)@', '@', mark) AS cell FROM file_kinds
    ) USING (file_name)
),
top_lines AS (
    FROM cut_lines WHERE line_no <= header_line
    QUALIFY row_number() OVER (PARTITION BY folder, file_name, line_no ORDER BY row_id) = 1
),
headers AS (
    SELECT folder, file_name, cells AS header FROM top_lines WHERE line_no = header_line AND cells IS NOT NULL
),
header_samples AS (
    SELECT DISTINCT folder, name[10:] AS sample_name, 'LFQ intensity ' || name[10:] AS intensity_column,
           list_position(header, intensity_column) - 1 AS intensity_position
    FROM headers, unnest(header) AS cell(name)
    WHERE file_name = 'proteinGroups.txt' AND starts_with(name, 'Peptides ')
),
absent_columns AS (
    SELECT folder, file_name, name
    FROM headers, unnest(CASE file_name
        WHEN 'proteinGroups.txt' THEN ['Protein IDs', 'Peptide sequences']
        WHEN 'chem_props.csv' THEN ['chem_source_id']
        WHEN 'metabolite_class.csv' THEN IF(list_contains(header, 'meatbolite_class_id'), [], ['metabolite_class_id'])
        ELSE ['Alignment ID', 'Average Rt(min)', 'Average Mz', 'Metabolite name', 'Adduct type',
              'Post curation result', 'Formula', 'INCHIKEY']
    END) AS required(name)
    WHERE list_position(header, name) IS NULL
    UNION ALL
    SELECT folder, 'proteinGroups.txt', intensity_column FROM header_samples WHERE intensity_position IS NULL
),
data_lines AS (
    SELECT folder, file_name, line_no, cells, header, cells IS NULL OR len(cells) > len(header) AS is_broken
    FROM cut_lines JOIN headers USING (folder, file_name)
    WHERE line_no > header_line AND line_text != ''
),
good_lines AS (
    SELECT * FROM data_lines ANTI JOIN absent_columns USING (folder, file_name) WHERE NOT is_broken
),
cleaned_lines AS (
    SELECT folder, file_name, line_no, header, [IF(list_contains(markers, cell), NULL, cell) FOR cell IN cells] AS cells
    FROM good_lines, (SELECT list(token) AS markers FROM missing)
),

-- The texts that read as numbers, in the graph tables and in the delivered files.
number_form(pattern) AS (VALUES (' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')),
numbers AS (
    SELECT text, try_cast(text AS DOUBLE) AS value
    FROM number_form, (
        SELECT unnest([mw, monoisotop_mass, met_count, precursor_mz, retention_time]) AS text FROM met_nodes
        UNION SELECT molecular_weight FROM rxn_nodes
    )
    WHERE regexp_full_match(text, pattern) AND isfinite(value)
),
cell_numbers AS (
    SELECT text, try_cast(text AS DOUBLE) AS value
    FROM number_form, (SELECT DISTINCT unnest(cells) AS text FROM cut_lines)
    WHERE regexp_full_match(text, pattern) AND isfinite(value)
),

-- The two graphs.
node_files(graph_name, file_name, label, own) AS (
    VALUES ('metabolite', 'metabolites', 'Metabolite', []::VARCHAR[]),
           ('metabolite', 'synonyms', 'Synonym', ['synonym_text']),
           ('metabolite', 'chem_props', 'Chem_Props', ['inchi', 'inchi_key', 'inchi_key_prefix', 'iso_smiles',
                                                       'mw', 'monoisotop_mass', 'common_name', 'mol_formula']),
           ('metabolite', 'metabolite_class', 'Class',
            ['class_source_id', 'class_level_name', 'class_name', 'class_source']),
           ('metabolite', 'pathways', 'Pathway', ['source_id', 'pathway_type', 'pathway_category', 'pathway_name']),
           ('metabolite', 'ontology', 'Ontology', ['common_name', 'ontology_type', 'met_count']),
           ('metabolite', 'features', 'Reference_Feature',
            ['feature_name', 'formula', 'precursor_mz', 'inchikey', 'retention_time']),
           ('metabolite', 'samples', 'Sample', ['sample_file', 'sample_condition', 'replicate', 'ion_mode']),
           ('metabolite', 'experiments', 'Experiment', ['experiment_desc', 'mass_spec', 'chromatography']),
           ('reaction', 'metabolites', 'Metabolite', ['node_name', 'chemical_formula', 'molecular_weight']),
           ('reaction', 'reactions', 'Reaction', ['node_name']),
           ('reaction', 'pathways', 'Pathway', ['node_name']),
           ('reaction', 'proteins', 'Protein', ['node_name', 'gene_name'])
),
edge_files(graph_name, file_name, label, src_file, dst_file, has_property) AS (
    VALUES ('metabolite', 'has_class', 'HAS_CLASS', 'metabolites', 'metabolite_class', false),
           ('metabolite', 'contains_metabolite', 'CONTAINS_METABOLITE', 'pathways', 'metabolites', true),
           ('metabolite', 'has_ontology', 'HAS_ONTOLOGY', 'metabolites', 'ontology', false),
           ('metabolite', 'has_synonym', 'HAS_SYNONYM', 'metabolites', 'synonyms', true),
           ('metabolite', 'has_properties', 'HAS_PROPERTIES', 'metabolites', 'chem_props', true),
           ('metabolite', 'matches_to', 'MATCHES_TO', 'features', 'metabolites', false),
           ('metabolite', 'part_of', 'MATCHES_TO', 'samples', 'experiments', false),
           ('reaction', 'reaction_to_metabolite', 'CONTAINS', 'reactions', 'metabolites', true),
           ('reaction', 'pathway_to_reaction', 'INCLUDES', 'pathways', 'reactions', false),
           ('reaction', 'protein_to_reaction', 'CATALYZES', 'proteins', 'reactions', false)
),
node_rows AS (
    SELECT * FROM (
        SELECT 'metabolite' AS graph_name, row_id, load_no, file_name, node_key FROM met_nodes
        UNION ALL SELECT 'reaction', row_id, load_no, file_name, node_key FROM rxn_nodes
    ) JOIN node_files USING (graph_name, file_name)
),
edge_rows AS (
    SELECT *,
           EXISTS (FROM node_rows n WHERE n.graph_name = e.graph_name AND n.file_name = src_file
                                      AND n.node_key = src_key) AS src_found,
           EXISTS (FROM node_rows n WHERE n.graph_name = e.graph_name AND n.file_name = dst_file
                                      AND n.node_key = dst_key) AS dst_found
    FROM (
        SELECT 'metabolite' AS graph_name, row_id, load_no, file_name, src_key, dst_key, edge_source AS property
        FROM met_edges
        UNION ALL SELECT 'reaction', row_id, load_no, file_name, src_key, dst_key, edge_role FROM rxn_edges
    ) e JOIN edge_files USING (graph_name, file_name)
),
edge AS (
    SELECT * REPLACE (IF(has_property, property, NULL) AS property)
    FROM edge_rows WHERE src_found AND dst_found
    QUALIFY row_number() OVER (PARTITION BY file_name, src_key, dst_key ORDER BY row_id) = 1
),
met_node AS (
    SELECT * REPLACE (
        (SELECT value FROM numbers WHERE text = mw) AS mw,
        (SELECT value FROM numbers WHERE text = monoisotop_mass) AS monoisotop_mass
    )
    FROM met_nodes JOIN node_files USING (file_name)
    WHERE graph_name = 'metabolite' AND node_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, node_key ORDER BY row_id) = 1
),
rxn_node AS (
    SELECT file_name, label, node_key, node_name,
           IF(file_name = 'metabolites', chemical_formula, NULL) AS chemical_formula,
           (SELECT value FROM numbers WHERE file_name = 'metabolites' AND text = molecular_weight) AS molecular_weight,
           IF(file_name = 'proteins', gene_name, NULL) AS gene_name
    FROM rxn_nodes JOIN node_files USING (file_name)
    WHERE graph_name = 'reaction' AND node_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, node_key ORDER BY row_id) = 1
),
members AS (
    SELECT src_key AS pathway_id, dst_key AS metabolite_id, property AS edge_source,
           count(*) OVER (PARTITION BY src_key) AS n_members
    FROM edge WHERE file_name = 'contains_metabolite'
),
described_by AS (
    SELECT src_key AS metabolite_id, n.*
    FROM edge e JOIN met_node n ON n.file_name = dst_file AND node_key = dst_key
    WHERE e.graph_name = 'metabolite' AND src_file = 'metabolites'
),
roles AS (
    SELECT src_key AS reaction_id, dst_key AS metabolite_id, property AS role
    FROM edge WHERE file_name = 'reaction_to_metabolite'
),
steps AS (SELECT src_key AS pathway_id, dst_key AS reaction_id FROM edge WHERE file_name = 'pathway_to_reaction'),
catalysts AS (SELECT src_key AS protein_id, dst_key AS reaction_id FROM edge WHERE file_name = 'protein_to_reaction'),
reactants AS (
    SELECT node_key AS metabolite_id, nullif(lower(trim(node_name, ' ')), '') AS folded_name, *
    FROM rxn_node WHERE file_name = 'metabolites'
),
currency AS (SELECT metabolite_id FROM roles GROUP BY metabolite_id ORDER BY count(*) DESC, metabolite_id LIMIT 6),
conversions AS (
    SELECT DISTINCT a.metabolite_id AS src, b.metabolite_id AS dst
    FROM roles a JOIN roles b USING (reaction_id) WHERE a.role = 'substrate' AND b.role = 'product'
),
specific_conversions AS (FROM conversions WHERE src NOT IN (FROM currency) AND dst NOT IN (FROM currency)),

-- Metabolomics.
crosswalk AS (
    SELECT compound_id AS chebi_id, IF(structure_text IN (FROM missing), NULL, structure_text) AS inchikey
    FROM structures WHERE structure_type = 'InChIKey'
),
confident AS (
    SELECT * REPLACE (
        nullif(average_rt_min, 'NaN') AS average_rt_min,
        nullif(average_mz, 'NaN') AS average_mz,
        IF(adduct_type IN (FROM missing), NULL, adduct_type) AS adduct_type,
        IF(post_curation_result IN (FROM missing), NULL, post_curation_result) AS post_curation_result,
        IF(formula IN (FROM missing), NULL, formula) AS formula
    ), nullif(lower(trim(metabolite_name, ' ')), '') AS folded_name
    FROM alignments
    WHERE inchikey NOT IN (FROM missing) AND metabolite_name NOT IN (FROM missing)
      AND NOT contains(metabolite_name, 'w/o MS2')
),
hits AS (
    SELECT DISTINCT experiment_id, metabolite_id
    FROM confident c JOIN described_by d ON file_name = 'chem_props' AND d.inchi_key = c.inchikey
),
library AS (
    SELECT *, IF(library_file = 'pos', 'Positive', 'Negative') AS ion_mode
    FROM library_compounds WHERE library_file IN ('pos', 'neg')
),
ranked_library AS (
    SELECT row_id, entry_id, inchikey, ion_mode,
           CASE WHEN inchikey IS NOT NULL AND entry_id IS NOT NULL THEN
               rank() OVER (PARTITION BY inchikey ORDER BY entry_id NULLS LAST)
               + (count(*) OVER (PARTITION BY inchikey, entry_id) - 1) / 2
           END AS average_rank
    FROM library WHERE inchikey IS NULL OR inchikey NOT IN ('', 'Internal Standard')
),

-- Proteomics.
tokens AS (
    SELECT row_id, experiment_id, list_name, token, (place - 1)::INTEGER AS token_position
    FROM (
        SELECT row_id, experiment_id, 'protein_ids' AS list_name, protein_ids AS cell FROM protein_groups
        UNION ALL SELECT row_id, experiment_id, 'peptide_sequences', peptide_sequences FROM protein_groups
    ), unnest(string_split(cell, ';')) WITH ORDINALITY AS part(token, place)
    WHERE cell NOT IN (FROM missing)
),
listed_proteins AS (
    SELECT row_id, experiment_id, token AS uniprot_id, token_position FROM tokens WHERE list_name = 'protein_ids'
),
listed_peptides AS (
    SELECT row_id, experiment_id, token AS peptide_sequence, token_position
    FROM tokens WHERE list_name = 'peptide_sequences'
),
peptide_nodes AS (
    SELECT experiment_id,
           row_number() OVER (PARTITION BY experiment_id ORDER BY min([row_id, token_position])) - 1 AS peptide_id,
           peptide_sequence
    FROM listed_peptides GROUP BY experiment_id, peptide_sequence
),
inference AS (
    SELECT row_id, experiment_id, uniprot_id, peptide_sequence
    FROM listed_proteins JOIN listed_peptides USING (row_id, experiment_id)
),
evidence AS (FROM inference WHERE uniprot_id != '' AND peptide_sequence != ''),
intensities AS (
    SELECT row_id, experiment_id, protein_ids, header[15:] AS sample_name, nullif(value, 'NaN') AS lfq_intensity,
           CASE WHEN isfinite(value) AND value > 0 THEN value END AS signal
    FROM protein_groups UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^lfq_intensity_')))
),
quantification AS (
    SELECT row_id, experiment_id, uniprot_id, lfq_intensity, sample_name
    FROM listed_proteins JOIN intensities USING (row_id, experiment_id) WHERE lfq_intensity IS DISTINCT FROM 0
),
heights AS (
    SELECT row_id, header[8:] AS sample_name, height
    FROM alignments UNPIVOT (height FOR header IN (COLUMNS('^height_'))) WHERE isfinite(height) AND height > 0
)
