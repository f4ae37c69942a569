SELECT folded_name, n_rows, coalesce(ids, []) AS metabolite_ids,
       CASE len(metabolite_ids) WHEN 0 THEN 'unknown' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS status
FROM (SELECT folded_name, count(*) AS n_rows FROM confident WHERE folded_name IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    SELECT lower(trim(synonym_text, ' ')) AS folded_name, list_sort(list(DISTINCT metabolite_id)) AS ids
    FROM described_by WHERE file_name = 'synonyms' GROUP BY ALL
) USING (folded_name)
