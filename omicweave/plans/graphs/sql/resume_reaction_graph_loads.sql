WITH delivered AS (
    SELECT *, bool_or(node_key IS NULL) OVER (PARTITION BY load_no, file_name) AS is_refused
    FROM node_rows WHERE graph_name = 'reaction'
),
created AS (SELECT file_name, node_key, min(load_no) AS since FROM delivered WHERE NOT is_refused GROUP BY ALL),
checked AS (
    SELECT load_no, file_name, [node_key] AS identity, is_refused, NOT is_refused AS is_usable FROM delivered
    UNION ALL
    SELECT load_no, e.file_name, [src_key, dst_key], false, coalesce(s.since <= load_no AND t.since <= load_no, false)
    FROM edge_rows e
    LEFT JOIN created s ON s.file_name = src_file AND s.node_key = src_key
    LEFT JOIN created t ON t.file_name = dst_file AND t.node_key = dst_key
    WHERE graph_name = 'reaction'
)
SELECT load_no, file_name, IF(is_refused, 'refused', 'loaded') AS status, count(*) AS n_rows,
       count(*) FILTER (is_usable AND place = 1) AS n_added,
       count(*) FILTER (NOT is_usable AND NOT is_refused) AS n_dangling,
       count(*) FILTER (is_usable AND place > 1) AS n_known
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, identity, is_usable ORDER BY load_no) AS place FROM checked)
GROUP BY load_no, file_name, is_refused
