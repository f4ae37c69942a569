SELECT row_id, node_key, (SELECT value FROM numbers WHERE text = mw) AS mw,
       (SELECT value FROM numbers WHERE text = monoisotop_mass) AS monoisotop_mass
FROM met_nodes WHERE file_name = 'chem_props'
