SELECT * FROM structures WHERE structure_type = 'InChIKey'
