WITH RECURSIVE available(metabolite_id, first_round) USING KEY (metabolite_id) AS (
    SELECT metabolite_id, 0 FROM roles GROUP BY metabolite_id
    HAVING metabolite_id IN (FROM currency)
        OR (count(*) FILTER (role = 'substrate') > 0 AND count(*) FILTER (role = 'product') = 0)
    UNION ALL
    SELECT metabolite_id, min(fired_in)
    FROM roles JOIN (
        SELECT reaction_id, max(first_round) + 1 AS fired_in
        FROM roles LEFT JOIN recurring.available USING (metabolite_id)
        WHERE role = 'substrate' GROUP BY reaction_id HAVING count(first_round) = count(*)
    ) USING (reaction_id)
    WHERE role = 'product' AND metabolite_id NOT IN (SELECT metabolite_id FROM recurring.available)
    GROUP BY metabolite_id
)
SELECT metabolite_id, first_round FROM reactants LEFT JOIN available USING (metabolite_id)
