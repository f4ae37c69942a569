SELECT folder, (place - 1)::INTEGER AS header_position, name AS header_name,
       CASE WHEN starts_with(name, 'Peptides ') THEN 'LFQ intensity ' || name[10:] END AS intensity_column
FROM headers, unnest(header) WITH ORDINALITY AS cell(name, place)
WHERE file_name = 'proteinGroups.txt'
