SELECT src_key, dst_key, property AS edge_source
FROM edge WHERE file_name = 'contains_metabolite'
