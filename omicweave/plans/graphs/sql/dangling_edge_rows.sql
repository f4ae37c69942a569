SELECT graph_name, row_id, file_name, src_key, dst_key,
       CASE WHEN src_key IS NULL THEN 'null' WHEN src_found THEN 'ok' ELSE 'unknown' END AS src_status,
       CASE WHEN dst_key IS NULL THEN 'null' WHEN dst_found THEN 'ok' ELSE 'unknown' END AS dst_status
FROM edge_rows WHERE NOT (src_found AND dst_found)
