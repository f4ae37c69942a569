SELECT folder, line_no, (place - 1)::INTEGER AS protein_position, uniprot_id, sample_name, value AS lfq_intensity
FROM (
    SELECT folder, line_no, cells[list_position(header, 'Protein IDs')] AS proteins, sample_name,
           cells[intensity_position + 1] AS text
    FROM good_lines JOIN header_samples USING (folder) WHERE file_name = 'proteinGroups.txt'
) LEFT JOIN cell_numbers USING (text), unnest(string_split(proteins, ';')) WITH ORDINALITY AS part(uniprot_id, place)
WHERE proteins NOT IN (FROM missing) AND value IS DISTINCT FROM 0
