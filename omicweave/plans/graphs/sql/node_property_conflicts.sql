WITH stated AS (
    SELECT *, first(value) OVER (PARTITION BY file_name, node_key, property_name ORDER BY row_id) AS kept_value
    FROM met_nodes
    UNPIVOT INCLUDE NULLS (value FOR property_name IN (COLUMNS(* EXCLUDE (row_id, load_no, file_name, node_key))))
    JOIN node_files USING (file_name)
    WHERE graph_name = 'metabolite' AND list_contains(own, property_name) AND node_key IS NOT NULL
)
SELECT file_name, node_key, property_name, kept_value, last(value ORDER BY row_id) AS latest_value,
       count(*) AS n_differing
FROM stated WHERE value IS DISTINCT FROM kept_value GROUP BY ALL
