from tests.fixtures import awkward_dir, configure, empty_dir, sample_dir, spark

__all__ = ["awkward_dir", "configure", "empty_dir", "sample_dir", "spark"]
