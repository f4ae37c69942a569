WITH parsed AS (
    SELECT folder, line_no, cells[list_position(header, 'Protein IDs')] AS protein_ids, value AS score,
           list_sort([
               name || '=' || cells[list_position(header, name)] FOR name IN list_distinct(header)
               IF name NOT IN ('Protein IDs', 'Score') AND cells[list_position(header, name)] IS NOT NULL
           ]) AS other_cells,
           protein_ids IS NOT NULL AND score IS NOT NULL AS is_ranked, starts_with(protein_ids, 'REV__') AS is_decoy
    FROM cleaned_lines LEFT JOIN cell_numbers ON text = cells[list_position(header, 'Score')]
    WHERE file_name = 'proteinGroups.txt'
),
rated AS (
    SELECT *, 101 * sum(is_decoy::INTEGER) OVER better <= count(*) OVER better AS is_low
    FROM parsed WINDOW better AS (PARTITION BY folder, is_ranked ORDER BY score DESC)
)
SELECT folder, line_no, protein_ids, score, other_cells,
       CASE WHEN NOT is_ranked THEN 'unranked' WHEN is_decoy THEN 'decoy'
            WHEN starts_with(protein_ids, 'CON__') THEN 'contaminant'
            WHEN bool_or(is_low) OVER (PARTITION BY folder, is_ranked ORDER BY score) THEN 'accepted'
            ELSE 'uncertain' END AS status
FROM rated
