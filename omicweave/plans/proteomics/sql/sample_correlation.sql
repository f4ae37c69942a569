SELECT experiment_id, sample_a, sample_b, count(x) AS n_groups,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(log2(x), log2(y)) END AS correlation
FROM (
    SELECT experiment_id, a.sample_name AS sample_a, b.sample_name AS sample_b,
           IF(b.signal IS NULL, NULL, a.signal) AS x, IF(a.signal IS NULL, NULL, b.signal) AS y
    FROM intensities a JOIN intensities b USING (row_id, experiment_id) WHERE a.sample_name < b.sample_name
)
GROUP BY ALL
