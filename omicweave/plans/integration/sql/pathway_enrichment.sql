WITH drawn AS (
    SELECT *, count(*) OVER (PARTITION BY experiment_id) AS n_hits FROM hits SEMI JOIN members USING (metabolite_id)
),
counted AS (
    SELECT experiment_id, pathway_id, count(*) AS n_overlap, n_members, n_hits
    FROM drawn JOIN members USING (metabolite_id) GROUP BY ALL
),
tests AS (
    SELECT counted.*, least(1, list_sum([
        exp(lgamma(n_members + 1) - lgamma(k + 1) - lgamma(n_members - k + 1)
            + lgamma(n_all - n_members + 1) - lgamma(n_hits - k + 1) - lgamma(n_all - n_members - n_hits + k + 1)
            - lgamma(n_all + 1) + lgamma(n_hits + 1) + lgamma(n_all - n_hits + 1))
        FOR k IN generate_series(n_overlap, least(n_members, n_hits))
    ])) AS p_value
    FROM counted, (SELECT count(DISTINCT metabolite_id) AS n_all FROM members)
)
SELECT * EXCLUDE (scaled), min(scaled) OVER (PARTITION BY experiment_id ORDER BY p_value DESC) AS q_value
FROM (SELECT *, p_value / cume_dist() OVER (PARTITION BY experiment_id ORDER BY p_value) AS scaled FROM tests)
