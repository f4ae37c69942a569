WITH preambles AS (
    SELECT folder, file_name, place,
           max(cell) FILTER (line_no = 1) AS sample_class, max(cell) FILTER (line_no = 2) AS file_type,
           max(cell) FILTER (line_no = 3) AS injection_order, max(cell) FILTER (line_no = 4) AS batch_id
    FROM top_lines JOIN headers USING (folder, file_name), unnest(cells) WITH ORDINALITY AS part(cell, place)
    WHERE len(cells) <= len(header) AND place > 1 AND cell NOT IN (FROM missing)
    GROUP BY folder, file_name, place
),
peak_cells AS (
    SELECT folder, file_name, line_no, cells[list_position(header, 'INCHIKEY')] AS inchikey,
           cells[list_position(header, 'Metabolite name')] AS metabolite_name, sample_name, place, cells[place] AS text
    FROM cleaned_lines, unnest(header) WITH ORDINALITY AS part(sample_name, place)
    WHERE file_name IN ('positive.tsv', 'negative.tsv') AND list_position(header, sample_name) = place
      AND sample_name NOT IN ('Alignment ID', 'Average Rt(min)', 'Average Mz', 'Metabolite name', 'Adduct type',
                              'Post curation result', 'Formula', 'INCHIKEY')
)
SELECT folder, IF(file_name = 'positive.tsv', 'Positive', 'Negative') AS ion_mode, line_no, inchikey, metabolite_name,
       sample_name, sample_class, file_type, injection_order, batch_id, value AS height
FROM peak_cells LEFT JOIN preambles USING (folder, file_name, place) LEFT JOIN cell_numbers USING (text)
WHERE inchikey IS NOT NULL AND NOT contains(metabolite_name, 'w/o MS2')
  AND (place = 1 OR injection_order IN (SELECT text FROM cell_numbers))
