WITH chosen AS (SELECT file_name, node_key FROM met_node WHERE file_name = 'pathways' AND pathway_category = 'disease'),
contents AS (FROM edge WHERE file_name = 'contains_metabolite' AND src_key IN (SELECT node_key FROM chosen)),
kept AS (
    FROM contents
    UNION ALL
    FROM edge WHERE starts_with(file_name, 'has_') AND src_key IN (SELECT dst_key FROM contents)
)
SELECT file_name, src_key, dst_key FROM kept
UNION SELECT dst_file, dst_key, NULL FROM kept
UNION SELECT file_name, node_key, NULL FROM chosen
