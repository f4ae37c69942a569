SELECT * EXCLUDE (ion_mode) REPLACE (IF(library_file = 'pos', cross_section, NULL) AS cross_section) FROM library
