SELECT row_id, inchikey, entry_id,
       IF(inchikey IS NULL OR entry_id IS NULL, NULL, avg(place) OVER (PARTITION BY inchikey, entry_id))
           AS average_rank,
       coalesce(average_rank = 1, false) AS is_first
FROM (SELECT *, row_number() OVER (PARTITION BY inchikey ORDER BY entry_id NULLS LAST) AS place FROM library_compounds)
