WITH own_edges AS (FROM edge WHERE graph_name = 'metabolite')
SELECT *, out_degree + in_degree = 0 AS is_orphan
FROM (
    SELECT file_name, node_key,
           (SELECT count(*) FROM own_edges WHERE src_file = n.file_name AND src_key = node_key) AS out_degree,
           (SELECT count(*) FROM own_edges WHERE dst_file = n.file_name AND dst_key = node_key) AS in_degree
    FROM met_node n
)
