WITH peaks AS (
    SELECT *, IF(file_name = 'positive.tsv', 'Positive', 'Negative') AS ion_mode FROM cleaned_lines
    WHERE file_name IN ('positive.tsv', 'negative.tsv')
)
SELECT * FROM (
    SELECT folder, ion_mode, line_no,
           (SELECT value FROM cell_numbers WHERE text = cells[list_position(header, 'Average Rt(min)')])
               AS average_rt_min,
           (SELECT value FROM cell_numbers WHERE text = cells[list_position(header, 'Average Mz')]) AS average_mz,
           cells[list_position(header, 'Metabolite name')] AS metabolite_name,
           cells[list_position(header, 'Adduct type')] AS adduct_type,
           cells[list_position(header, 'Post curation result')] AS post_curation_result,
           cells[list_position(header, 'Formula')] AS formula,
           cells[list_position(header, 'INCHIKEY')] AS inchikey
    FROM peaks
) LEFT JOIN crosswalk USING (inchikey)
WHERE inchikey IS NOT NULL AND NOT contains(metabolite_name, 'w/o MS2')
