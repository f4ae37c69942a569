SELECT folder, file_name,
       CASE WHEN file_name NOT IN (SELECT file_name FROM file_kinds) THEN 'unknown_file'
            WHEN header IS NULL THEN 'no_header' WHEN names IS NOT NULL THEN 'missing_columns' ELSE 'ok' END AS status,
       coalesce(names, []) AS missing_columns,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_broken, 0) AS n_broken, coalesce(n_short, 0) AS n_short
FROM (SELECT DISTINCT folder, file_name FROM inbox_lines)
LEFT JOIN headers USING (folder, file_name)
LEFT JOIN (SELECT folder, file_name, list_sort(list(name)) AS names FROM absent_columns GROUP BY ALL)
    USING (folder, file_name)
LEFT JOIN (
    SELECT folder, file_name, count(*) AS n_lines, count(*) FILTER (is_broken) AS n_broken,
           count(*) FILTER (len(cells) < len(header)) AS n_short
    FROM data_lines GROUP BY ALL
) USING (folder, file_name)
