WITH created AS (
    FROM node_rows WHERE graph_name = 'metabolite' AND node_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, node_key ORDER BY load_no, row_id) = 1
)
SELECT file_name, node_key AS src_key, NULL::VARCHAR AS dst_key, load_no, row_id FROM created
UNION ALL
SELECT e.file_name, src_key, dst_key, e.load_no, e.row_id
FROM edge_rows e
JOIN created s ON s.file_name = src_file AND s.node_key = src_key AND s.load_no <= e.load_no
JOIN created t ON t.file_name = dst_file AND t.node_key = dst_key AND t.load_no <= e.load_no
WHERE e.graph_name = 'metabolite'
QUALIFY row_number() OVER (PARTITION BY e.file_name, src_key, dst_key ORDER BY e.load_no, e.row_id) = 1
