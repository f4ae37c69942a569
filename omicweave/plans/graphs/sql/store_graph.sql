WITH declared AS (
    SELECT graph_name, file_name, label AS table_name FROM node_files
    UNION ALL
    SELECT e.graph_name, e.file_name, concat_ws('-', s.label, e.label, t.label)
    FROM edge_files e
    JOIN node_files s ON s.graph_name = e.graph_name AND s.file_name = src_file
    JOIN node_files t ON t.graph_name = e.graph_name AND t.file_name = dst_file
)
SELECT graph_name, table_name, count(node_key) AS n_rows, min(node_key) AS min_key, max(node_key) AS max_key
FROM declared LEFT JOIN (
    SELECT DISTINCT graph_name, file_name, node_key FROM node_rows
    UNION ALL SELECT graph_name, file_name, src_key FROM edge
) USING (graph_name, file_name)
GROUP BY ALL
