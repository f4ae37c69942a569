SELECT row_id, sample_name, lfq_intensity FROM intensities WHERE lfq_intensity IS DISTINCT FROM 0
