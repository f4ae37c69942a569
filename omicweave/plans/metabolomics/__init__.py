"""Aligned peaks, spectral libraries, and the crosswalk from InChIKeys to compound ids."""
