WITH arrived AS (SELECT file_name, node_key, min(load_no) AS since FROM rxn_nodes GROUP BY ALL),
stored AS (
    SELECT e.file_name, src_key, dst_key, min(load_no) AS load_no
    FROM edge_rows e
    JOIN arrived s ON s.file_name = src_file AND s.node_key = src_key AND s.since <= load_no
    JOIN arrived t ON t.file_name = dst_file AND t.node_key = dst_key AND t.since <= load_no
    WHERE graph_name = 'reaction' GROUP BY ALL
),
gains AS (
    SELECT greatest(s.load_no, m.load_no) AS load_no, s.src_key AS pathway_id, member_label, member_key, count(*) AS n
    FROM stored s JOIN (
        SELECT load_no, src_key AS reaction_id, 'Metabolite' AS member_label, dst_key AS member_key
        FROM stored WHERE file_name = 'reaction_to_metabolite'
        UNION ALL SELECT load_no, dst_key, 'Protein', src_key FROM stored WHERE file_name = 'protein_to_reaction'
    ) m ON s.file_name = 'pathway_to_reaction' AND s.dst_key = reaction_id
    GROUP BY ALL
)
SELECT load_no, pathway_id, member_label, member_key,
       (sum(n) OVER so_far - n)::BIGINT AS n_before, (sum(n) OVER so_far)::BIGINT AS n_after
FROM gains
WINDOW so_far AS (PARTITION BY pathway_id, member_label, member_key ORDER BY load_no)
