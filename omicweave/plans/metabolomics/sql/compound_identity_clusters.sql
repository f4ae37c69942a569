WITH RECURSIVE
has AS (SELECT DISTINCT chebi_id, inchikey FROM crosswalk WHERE inchikey IS NOT NULL),
connected(chebi_id, reached) AS (
    SELECT chebi_id, chebi_id FROM has
    UNION
    SELECT c.chebi_id, b.chebi_id FROM connected c JOIN has a ON a.chebi_id = reached JOIN has b USING (inchikey)
)
SELECT c.chebi_id, min(reached) AS cluster_id, count(DISTINCT reached) AS n_compounds,
       count(DISTINCT inchikey) AS n_keys
FROM connected c JOIN has ON has.chebi_id = reached
GROUP BY ALL
