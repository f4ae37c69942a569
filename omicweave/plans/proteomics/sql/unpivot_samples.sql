SELECT row_id, sample_name, lfq_intensity FROM intensities
