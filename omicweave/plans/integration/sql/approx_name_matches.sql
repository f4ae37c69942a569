-- DuckDB counts edits in bytes, so the distance is taken between texts whose characters were first
-- replaced by one-byte stand-ins. The byte distance only narrows the pairs down.
WITH known AS (
    SELECT DISTINCT lower(trim(synonym_text, ' ')) AS folded_synonym
    FROM met_node WHERE file_name = 'synonyms' AND folded_synonym != ''
),
pairs AS (
    SELECT folded_name, folded_synonym,
           array_to_string(list_distinct(string_split(folded_name || folded_synonym, '')), '') AS alphabet
    FROM (SELECT DISTINCT folded_name FROM confident WHERE folded_name NOT IN (FROM known))
    JOIN known ON abs(length(folded_name) - length(folded_synonym)) <= 2
    WHERE levenshtein(folded_name, folded_synonym) <= 8
)
SELECT folded_name, folded_synonym,
       levenshtein(translate(folded_name, alphabet, stand_ins), translate(folded_synonym, alphabet, stand_ins))::INTEGER
           AS distance
FROM pairs, (SELECT string_agg(chr(code::INTEGER), '') AS stand_ins FROM range(1, 128) AS codes(code))
WHERE distance <= 2
