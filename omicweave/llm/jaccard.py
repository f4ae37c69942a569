"""Exact Jaccard similarity checks on the full shingle sets of texts."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from omicweave.llm.arrays import Ragged, matrix_to_binary, mix64
from omicweave.llm.words import hash_shingles, split_text_batches
from omicweave.operators.kernels import Batches, KernelResults, columns, map_batches


def fingerprints(sets: Ragged) -> pa.Array:
    """Return a 16-byte fingerprint per set, used to detect identical sets."""
    checksums = [
        sets.reduce(np.add, values) for values in (sets.values, mix64(sets.values))
    ]
    return matrix_to_binary(np.stack(checksums, axis=1))


def meets_threshold(
    total_sizes: np.ndarray, union_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether each pair has a Jaccard similarity of at least ``percent``, using exact integer arithmetic."""
    return 100 * (total_sizes - union_sizes) >= percent * union_sizes


def are_similar(
    sets: Ragged, left: np.ndarray, right: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether each pair of sets, indexed by ``left`` and ``right``, meets the similarity threshold."""
    interleaved = sets.take(np.stack([left, right], axis=1).ravel())
    concatenated = Ragged(interleaved.values, interleaved.offsets[::2])
    return meets_threshold(concatenated.sizes, concatenated.distinct().sizes, percent)


def verify_pairs(pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Keep the rows whose ``text`` and ``other_text`` are similar, and drop those two columns."""
    schema = pairs.drop("text", "other_text").schema.toDDL()
    return map_batches(
        pairs, partial(_verify_pairs_kernel, shingle_words, percent), schema
    )


def _verify_pairs_kernel(
    shingle_words: int, percent: int, batches: Batches
) -> KernelResults:
    for batch in split_text_batches(batches):
        sets = hash_shingles(
            pa.concat_arrays([batch["text"], batch["other_text"]]), shingle_words
        ).distinct()
        row_indices = np.arange(len(batch))
        is_similar = are_similar(sets, row_indices, row_indices + len(batch), percent)
        yield columns(batch.drop_columns(["text", "other_text"]).filter(is_similar))
