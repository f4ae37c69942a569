SELECT a.pathway_id AS pathway_a, b.pathway_id AS pathway_b, count(*) AS n_shared,
       a.n_members + b.n_members - n_shared AS n_union, n_shared / n_union AS jaccard
FROM members a JOIN members b USING (metabolite_id) WHERE a.pathway_id < b.pathway_id
GROUP BY a.pathway_id, b.pathway_id, a.n_members, b.n_members HAVING 2 * n_shared >= n_union
