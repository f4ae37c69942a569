SELECT file_name, src_key, dst_key, load_no, row_id, property AS edge_role
FROM edge_rows WHERE graph_name = 'reaction' AND src_found AND dst_found
