SELECT *, CASE sign(stated_count - actual_count)
              WHEN 0 THEN 'equal' WHEN 1 THEN 'too_high' WHEN -1 THEN 'too_low' ELSE 'unstated' END AS status
FROM (
    SELECT node_key AS ontology_id, common_name, (SELECT value FROM numbers WHERE text = met_count) AS stated_count,
           (SELECT count(*) FROM edge e WHERE e.file_name = 'has_ontology' AND dst_key = node_key) AS actual_count
    FROM met_node WHERE file_name = 'ontology'
)
