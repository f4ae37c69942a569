WITH RECURSIVE leads_to(origin, reached) AS (
    SELECT metabolite_id, metabolite_id FROM reactants WHERE metabolite_id NOT IN (FROM currency)
    UNION
    SELECT origin, dst FROM leads_to JOIN specific_conversions ON src = reached
)
SELECT a.origin AS metabolite_id, min(a.reached) AS pool_id, count(*) AS pool_size
FROM leads_to a JOIN leads_to b ON b.origin = a.reached AND b.reached = a.origin
GROUP BY ALL
