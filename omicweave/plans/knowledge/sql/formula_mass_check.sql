WITH masses(symbol, mass) AS (
    VALUES ('C', 12e0), ('H', 1.00782503), ('N', 14.00307401), ('O', 15.99491462), ('P', 30.973762), ('S', 31.97207117)
),
records AS (FROM met_node WHERE file_name = 'chem_props'),
summed AS (
    SELECT node_key, sum(mass * coalesce(try_cast(part[2:] AS INTEGER), 1)) AS formula_mass
    FROM (SELECT *, unnest(regexp_extract_all(mol_formula, '[A-Z][0-9]*')) AS part FROM records)
    JOIN masses ON symbol = part[1]
    WHERE regexp_full_match(mol_formula, '([CHNOPS][0-9]{0,4})+') GROUP BY ALL
)
SELECT node_key AS chem_source_id, monoisotop_mass AS stated_mass, formula_mass,
       CASE WHEN formula_mass IS NULL THEN 'no_formula' WHEN stated_mass IS NULL THEN 'no_mass'
            WHEN abs(stated_mass - formula_mass) <= 1e-2 THEN 'ok' ELSE 'mismatch' END AS status
FROM records LEFT JOIN summed USING (node_key)
