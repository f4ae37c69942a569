SELECT cells[coalesce(list_position(header, 'metabolite_class_id'), list_position(header, 'meatbolite_class_id'))]
           AS metabolite_class_id,
       cells[list_position(header, 'class_source_id')] AS class_source_id,
       cells[list_position(header, 'class_level_name')] AS class_level_name,
       cells[list_position(header, 'class_name')] AS class_name,
       cells[list_position(header, 'source')] AS class_source
FROM good_lines WHERE file_name = 'metabolite_class.csv' AND metabolite_class_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metabolite_class_id ORDER BY folder, line_no) = 1
