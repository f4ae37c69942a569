SELECT experiment_id, ion_mode, outcome, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY experiment_id, ion_mode) AS share
FROM (
    SELECT experiment_id, ion_mode, CASE
        WHEN coalesce(inchikey, '') IN (FROM missing) THEN 'no_key'
        WHEN coalesce(metabolite_name, '') IN (FROM missing) THEN 'no_name'
        WHEN contains(metabolite_name, 'w/o MS2') THEN 'no_ms2'
        WHEN inchikey IN (SELECT inchikey FROM crosswalk) THEN 'matched'
        ELSE 'unmatched'
    END AS outcome
    FROM alignments
)
GROUP BY experiment_id, ion_mode, outcome
