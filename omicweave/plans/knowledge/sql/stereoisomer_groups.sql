SELECT inchi_key[:14] AS skeleton, list_sort(list(DISTINCT inchi_key)) AS inchi_keys,
       list_sort(list(DISTINCT metabolite_id)) AS metabolite_ids
FROM described_by WHERE file_name = 'chem_props' AND regexp_full_match(inchi_key, '[A-Z]{14}-[A-Z]{10}-[A-Z]')
GROUP BY ALL HAVING len(inchi_keys) >= 2
