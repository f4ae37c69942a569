"""Reference implementations of the corpus queries expressible in plain DuckDB SQL, assuming unique document ids.

These queries use brute-force pairwise comparison and are not optimized. Tests validate the Spark jobs against them.
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256({_LOWERED}) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY {_LOWERED})
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
words AS (
    SELECT doc_id, len(list) AS n_words, unnest(list) AS word, unnest(list[2:]) AS next_word
    FROM (SELECT doc_id, {_SPACED_WORDS} AS list FROM documents)),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM words WHERE next_word IS NOT NULL OR n_words = 1),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT src, dst
    FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n_shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * n_shared >= 80 * (a.n + b.n - n_shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept,
       count(*) AS component_size
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

BENCHMARK_LEAKS = f"""
WITH
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
texts AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, size, unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS run
    FROM (SELECT *, least(len(words), 10) AS size FROM items) WHERE size > 0),
runs AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS place,
           unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

REPEATED_LINES = f"""
WITH
lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, place) AS line, list_distinct({_SPACED_WORDS}) AS words
    FROM (SELECT doc_id, unnest(list) AS text, unnest(range(len(list))) AS place
          FROM (SELECT doc_id, string_split(text, chr(10)) AS list FROM documents))),
tokens AS MATERIALIZED (SELECT line, len(words) AS n, unnest(words) AS token FROM lines),
repeated AS (
    SELECT DISTINCT later.line, true AS is_repeat
    FROM tokens later JOIN tokens earlier ON later.token = earlier.token AND later.line > earlier.line
    GROUP BY later.line, later.n, earlier.line, earlier.n
    HAVING 100 * count(*) >= 80 * (later.n + earlier.n - count(*))),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(is_repeat) AS n_removed,
           coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (is_repeat IS NULL), '') AS text
    FROM lines LEFT JOIN repeated USING (line) GROUP BY doc_id)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

PHRASE_COLLOCATIONS = rf"""
WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
suffixes AS MATERIALIZED (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM clauses),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([[x], [x, y], [x, y, z]]) AS words FROM suffixes)
    WHERE words[-1] IS NOT NULL GROUP BY ALL HAVING f >= 10),
inner_pairs AS (SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM counts WHERE len(words) = 3),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM counts c
    WHERE NOT EXISTS (FROM inner_pairs i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 50 * c.f)),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM suffixes GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
