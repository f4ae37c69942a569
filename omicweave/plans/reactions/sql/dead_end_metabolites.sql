SELECT metabolite_id, node_name, count(*) FILTER (role = 'substrate') AS n_consuming,
       count(*) FILTER (role = 'product') AS n_producing,
       CASE WHEN n_consuming + n_producing = 0 THEN 'unused'
            WHEN n_producing = 0 THEN 'never_produced' ELSE 'never_consumed' END AS status
FROM reactants LEFT JOIN roles USING (metabolite_id)
GROUP BY metabolite_id, node_name HAVING n_consuming = 0 OR n_producing = 0
