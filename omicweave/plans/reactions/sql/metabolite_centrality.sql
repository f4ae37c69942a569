WITH RECURSIVE
nodes AS (
    SELECT metabolite_id, (SELECT count(*) FROM conversions WHERE src = metabolite_id) AS n_out_links,
           count(*) OVER () AS n
    FROM reactants
),
scores(iteration, metabolite_id, n_out_links, n, score) AS (
    SELECT 0, metabolite_id, n_out_links, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, metabolite_id, n_out_links, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(IF(n_out_links = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT dst, sum(score / n_out_links) AS received
        FROM scores JOIN conversions ON src = metabolite_id GROUP BY dst
    ) ON dst = metabolite_id
    WHERE iteration < 20
)
SELECT metabolite_id, n_out_links, score FROM scores WHERE iteration = 20
