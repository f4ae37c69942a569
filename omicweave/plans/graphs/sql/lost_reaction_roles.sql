SELECT reaction_id, metabolite_id, role AS kept_role,
       list_sort(list(DISTINCT edge_role) FILTER (edge_role IS DISTINCT FROM role AND edge_role IS NOT NULL))
           AS lost_roles,
       count(*) AS n_rows
FROM roles
JOIN rxn_edges ON file_name = 'reaction_to_metabolite' AND src_key = reaction_id AND dst_key = metabolite_id
GROUP BY reaction_id, metabolite_id, role HAVING len(lost_roles) > 0
