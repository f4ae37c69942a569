SELECT cells[list_position(header, 'chem_source_id')] AS chem_source_id,
       cells[list_position(header, 'inchi')] AS inchi,
       cells[list_position(header, 'inchi_key')] AS inchi_key,
       cells[list_position(header, 'inchi_key_prefix')] AS inchi_key_prefix,
       cells[list_position(header, 'iso_smiles')] AS iso_smiles,
       (SELECT value FROM cell_numbers WHERE text = cells[list_position(header, 'mw')]) AS mw,
       (SELECT value FROM cell_numbers WHERE text = cells[list_position(header, 'monoisotop_mass')]) AS monoisotop_mass,
       cells[list_position(header, 'common_name')] AS common_name,
       cells[list_position(header, 'mol_formula')] AS mol_formula
FROM good_lines WHERE file_name = 'chem_props.csv' AND chem_source_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY chem_source_id ORDER BY folder, line_no) = 1
