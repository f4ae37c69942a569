SELECT lower(trim(synonym_text, ' ')) AS folded_name, count(DISTINCT metabolite_id) AS n_metabolites,
       list_sort(list(DISTINCT metabolite_id)) AS metabolite_ids, count(DISTINCT synonym_text) AS n_spellings
FROM described_by WHERE file_name = 'synonyms' AND folded_name != ''
GROUP BY ALL HAVING n_metabolites >= 2
