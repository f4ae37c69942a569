SELECT library_file || ':' || entry_id AS reference_feature_id, metabolite_id, compound_name AS feature_name, formula,
       nullif(precursor_mz, 'NaN') AS precursor_mz, inchikey, nullif(retention_time, 'NaN') AS retention_time
FROM (
    FROM library WHERE entry_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY library_file, entry_id ORDER BY row_id) = 1
) LEFT JOIN (
    SELECT DISTINCT metabolite_id, inchi_key AS inchikey
    FROM described_by WHERE file_name = 'chem_props' AND inchi_key NOT IN ('', 'Internal Standard')
) USING (inchikey)
