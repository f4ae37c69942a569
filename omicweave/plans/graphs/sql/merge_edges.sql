SELECT file_name, src_key, dst_key, property AS edge_role FROM edge WHERE graph_name = 'reaction'
