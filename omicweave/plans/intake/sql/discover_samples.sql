SELECT folder, sample_name, intensity_column, intensity_position FROM header_samples
