SELECT src_key, dst_key, property AS edge_role
FROM edge WHERE file_name = 'reaction_to_metabolite'
