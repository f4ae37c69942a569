WITH gaps AS (
    SELECT experiment_id, inchikey, min(abs(p.average_rt_min - n.average_rt_min)) AS rt_gap
    FROM confident p JOIN confident n USING (experiment_id, inchikey)
    WHERE p.ion_mode = 'Positive' AND n.ion_mode = 'Negative'
      AND isfinite(p.average_rt_min) AND isfinite(n.average_rt_min)
    GROUP BY ALL
)
SELECT experiment_id, inchikey, n_positive, n_negative,
       CASE WHEN n_negative = 0 THEN 'positive' WHEN n_positive = 0 THEN 'negative' ELSE 'both' END AS seen_in,
       rt_gap, coalesce(inchikey IN (SELECT inchikey FROM library_compounds), false) AS in_library
FROM (
    SELECT experiment_id, inchikey, count(*) FILTER (ion_mode = 'Positive') AS n_positive,
           count(*) FILTER (ion_mode = 'Negative') AS n_negative
    FROM confident WHERE ion_mode IN ('Positive', 'Negative') GROUP BY ALL
) LEFT JOIN gaps USING (experiment_id, inchikey)
