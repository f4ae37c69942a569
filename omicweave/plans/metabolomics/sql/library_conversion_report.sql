SELECT inchikey, n_entries, lowest_id, coalesce(ids, []) AS chebi_ids,
       CASE WHEN lowest_id IS NULL THEN 'no_id' WHEN best_rank > 1 THEN 'tied'
            WHEN ids IS NULL THEN 'unmatched' ELSE 'converted' END AS status
FROM (
    SELECT inchikey, count(*) AS n_entries, min(entry_id) AS lowest_id, min(average_rank) AS best_rank
    FROM ranked_library WHERE inchikey IS NOT NULL GROUP BY ALL
) LEFT JOIN (SELECT inchikey, list_sort(list(DISTINCT chebi_id)) AS ids FROM crosswalk GROUP BY ALL) USING (inchikey)
