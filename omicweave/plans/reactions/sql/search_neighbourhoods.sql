WITH RECURSIVE
terms(search_term) AS (
    SELECT unnest(['vuxA', 'protein of unknown function'])
    UNION SELECT compound_name FROM library_compounds WHERE compound_name != ''
),
links AS MATERIALIZED (
    SELECT l.*, label || ':' || next_key AS step
    FROM (
        SELECT src_file AS file_name, src_key AS node_key, dst_file AS next_file, dst_key AS next_key
        FROM edge WHERE graph_name = 'reaction'
        UNION ALL SELECT dst_file, dst_key, src_file, src_key FROM edge WHERE graph_name = 'reaction'
    ) l JOIN rxn_node n ON n.file_name = next_file AND n.node_key = next_key
),
paths AS (
    SELECT DISTINCT search_term, file_name, node_key, [label || ':' || node_key] AS path
    FROM (SELECT *, unnest([node_name, gene_name]) AS search_term FROM rxn_node) JOIN terms USING (search_term)
    UNION ALL
    SELECT search_term, next_file, next_key, list_append(path, step)
    FROM paths JOIN links USING (file_name, node_key) WHERE len(path) <= 2
)
SELECT search_term, label, node_key, node_name, (min(len(path)) - 1)::INTEGER AS distance, count(*) AS n_paths,
       min(path) AS first_path
FROM (FROM paths QUALIFY len(path) = min(len(path)) OVER (PARTITION BY search_term, file_name, node_key))
JOIN rxn_node USING (file_name, node_key)
GROUP BY ALL
