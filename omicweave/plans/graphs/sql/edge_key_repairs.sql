WITH meanings AS (
    SELECT file_name AS node_file, regexp_replace(lower(trim(node_key, ' ')), '\.0$', '') AS loose,
           min(node_key) AS meant
    FROM met_nodes GROUP BY ALL HAVING count(DISTINCT node_key) = 1
)
SELECT row_id, file_name, src_key, dst_key,
       IF(src_found, src_key, s.meant) AS fixed_src_key, IF(dst_found, dst_key, t.meant) AS fixed_dst_key
FROM edge_rows
LEFT JOIN meanings s ON s.node_file = src_file AND s.loose = regexp_replace(lower(trim(src_key, ' ')), '\.0$', '')
LEFT JOIN meanings t ON t.node_file = dst_file AND t.loose = regexp_replace(lower(trim(dst_key, ' ')), '\.0$', '')
WHERE graph_name = 'metabolite' AND NOT (src_found AND dst_found)
  AND fixed_src_key IS NOT NULL AND fixed_dst_key IS NOT NULL
