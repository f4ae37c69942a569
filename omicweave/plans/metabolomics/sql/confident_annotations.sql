SELECT * EXCLUDE (folded_name) REPLACE (exported_at::TIMESTAMP AS exported_at) FROM confident
