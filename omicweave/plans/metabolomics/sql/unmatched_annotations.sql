SELECT *,
       (SELECT min(chebi_id) FROM crosswalk c WHERE length(u.inchikey) >= 14 AND c.inchikey[:14] = u.inchikey[:14])
           AS suggested_chebi_id
FROM (
    SELECT inchikey, first(metabolite_name ORDER BY row_id) AS metabolite_name, count(*) AS n_rows,
           count(DISTINCT experiment_id) AS n_experiments
    FROM confident ANTI JOIN crosswalk USING (inchikey) GROUP BY inchikey
) u
