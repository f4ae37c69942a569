SELECT src_key, dst_key
FROM edge WHERE file_name = 'matches_to'
