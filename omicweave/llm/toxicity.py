"""Toxicity severity scoring with cumulative-link ordinal regression on sparse text features.

Features are words and their byte prefixes, which generalize to inflected forms. Spark samples the labelled rows
and selects the features associated with high grades. The reduced problem is small enough to fit in a single
process, and all documents are then scored in one pass without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from omicweave.functions.expressions import named_columns
from omicweave.llm.arrays import Ragged, as_signed
from omicweave.llm.documents import unpack
from omicweave.llm.ordinal_regression import exceedance_probabilities, fit_ordinal
from omicweave.llm.tasks import with_kernel_column
from omicweave.llm.words import ALPHANUMERIC, Words, split_text_batches
from omicweave.operators.kernels import Batches, KernelResults, map_batches
from omicweave.operators.keyed import first_per_key
from omicweave.sources.scratch import materialize_observed

_STEM_BYTES = (4, 6)
_MIN_DOCUMENTS = 2
_MIN_Z_SCORE = 4
_TYPICAL_WORDS = 100


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with one weight per hashed feature, shared across the ascending grade ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        n_grades: int,
        max_rows: int = 20_000,
        l2_penalty: float = 0.1,
    ) -> "SeverityModel":
        """Fit a model on ``labels``, which map ``doc_id`` to a ``grade`` from 0 (clean) to ``n_grades - 1``.

        At most ``max_rows`` labelled documents are sampled by id hash. Every feature associated with high grades gets
        a weight, and the driver collects one entry per selected feature per sampled document that contains it.
        Labels with a null id or a null or out-of-range grade are ignored. A document with several grades takes the
        highest, and texts are deduplicated by id. If no feature is selected, all texts get the same score, based on
        the grade frequencies.
        """
        if n_grades < 2:
            raise ValueError("There must be two grades or more")
        sample, grade_stats = materialize_observed(
            _sample_labelled_docs(docs, labels, n_grades, max_rows),
            mean="avg(grade)",
            spread="stddev_pop(grade)",
        )
        features = (
            _select_significant_features(sample, **grade_stats)
            if grade_stats["spread"]
            else np.empty(0, np.int64)
        )
        schema = "grade INT, features ARRAY<INT>, values ARRAY<DOUBLE>"
        matrix = map_batches(
            sample, partial(_build_feature_matrix_rows, features), schema
        ).toArrow()
        grades, indices, values = (column.combine_chunks() for column in matrix.columns)
        indices = Ragged.from_arrow(indices)
        values = values.flatten().to_numpy()
        return cls(
            features,
            *fit_ordinal(
                indices, values, grades.to_numpy(), len(features), n_grades, l2_penalty
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the expected ``severity``, median ``grade`` and per-grade ``probabilities`` to every row.

        Null and empty texts have no features and get the same score as any clean text. Each row is scored on its full
        text, regardless of its id or any duplicates. Existing columns with the same names are overwritten, and empty
        input returns no rows.
        """
        score_columns = {
            name: f"scored.{name}" for name in ("severity", "grade", "probabilities")
        }
        return unpack(self._scored(docs), **score_columns)

    def drop_toxic(self, docs: DataFrame, max_severity: float = 0.5) -> DataFrame:
        """Return the rows whose expected severity is at most ``max_severity``, with all columns unchanged."""
        return unpack(self._scored(docs).where(col("scored.severity") <= max_severity))

    def _scored(self, docs: DataFrame) -> DataFrame:
        schema = "severity DOUBLE, grade INT, probabilities ARRAY<DOUBLE>"
        return with_kernel_column(
            docs.selectExpr("struct(*) AS row"),
            "scored",
            self._predict,
            schema,
            text="string(row.text)",
        )

    def _predict(self, batches: Batches) -> KernelResults:
        vocabulary = pd.Index(self.features)
        for batch in split_text_batches(batches):
            indices, values = _compute_feature_values(batch["text"], vocabulary)
            exceedance = exceedance_probabilities(
                indices.reduce(np.add, self.weights[indices.values] * values),
                self.thresholds,
            )
            probabilities = -np.diff(exceedance, prepend=1, append=0)
            yield {
                "severity": exceedance.sum(axis=1),
                "grade": (exceedance > 0.5).sum(axis=1),
                "probabilities": pa.FixedSizeListArray.from_arrays(
                    probabilities.ravel(), probabilities.shape[1]
                ),
            }


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, n_grades: int, max_rows: int
) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "int(grade) AS grade").where(
        f"grade BETWEEN 0 AND {n_grades - 1}"
    )
    doc_grades = (
        valid_labels.groupBy("doc_id")
        .agg(*named_columns(grade="max(grade)"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_grades = broadcast(
        doc_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.selectExpr("doc_id", "string(text) AS text").join(
        sampled_grades, "doc_id"
    )
    return first_per_key(texts, ["doc_id"], "xxhash64(text)").drop("doc_id")


def _select_significant_features(
    sample: DataFrame, mean: float, spread: float
) -> np.ndarray:
    """Return the features whose documents have a significantly above-average grade, by descending z-score."""
    counts = map_batches(
        sample, _count_features, "feature BIGINT, n_docs BIGINT, grades BIGINT"
    )
    z_score = f"(sum(grades) - {mean}D * sum(n_docs)) / ({spread}D * sqrt(sum(n_docs)))"
    feature_stats = counts.groupBy("feature").agg(
        *named_columns(n_docs="sum(n_docs)", z_score=z_score)
    )
    significant = feature_stats.where(
        f"n_docs >= {_MIN_DOCUMENTS} AND z_score >= {_MIN_Z_SCORE}"
    )
    ranked_rows = significant.orderBy(desc("z_score"), "feature").collect()
    return np.array([row.feature for row in ranked_rows], np.int64)


def _extract_features(texts: pa.Array) -> Ragged:
    words = Words.of(texts, ALPHANUMERIC)
    hash_arrays = [
        words.hashes().values,
        *(words.hashes(n_bytes).values + np.uint64(n_bytes) for n_bytes in _STEM_BYTES),
    ]
    return Ragged(
        as_signed(np.stack(hash_arrays, axis=1).ravel()),
        words.offsets * len(hash_arrays),
    )


def _compute_feature_values(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[Ragged, np.ndarray]:
    """Return the ``vocabulary`` indices of each text's features and their length-normalized term frequencies."""
    features = _extract_features(texts)
    vocab_indices = vocabulary.get_indexer(features.values)
    matches = np.flatnonzero(vocab_indices >= 0)
    indices, counts = Ragged(
        vocab_indices[matches], np.searchsorted(matches, features.offsets)
    ).counted()
    n_words = features.sizes[indices.owners()] / (1 + len(_STEM_BYTES))
    return indices, np.sqrt(counts) / (1 + n_words / _TYPICAL_WORDS) ** 0.25


def _count_features(batches: Batches) -> KernelResults:
    for batch in split_text_batches(batches):
        doc_features = _extract_features(batch["text"]).distinct()
        codes, features = pd.factorize(doc_features.values)
        grade_sums = np.bincount(
            codes, batch["grade"].to_numpy()[doc_features.owners()]
        ).astype(np.int64)
        yield {"feature": features, "n_docs": np.bincount(codes), "grades": grade_sums}


def _build_feature_matrix_rows(features: np.ndarray, batches: Batches) -> KernelResults:
    vocabulary = pd.Index(features)
    for batch in split_text_batches(batches):
        indices, values = _compute_feature_values(batch["text"], vocabulary)
        yield {
            "grade": batch["grade"],
            "features": indices.to_arrow(),
            "values": Ragged(values, indices.offsets).to_arrow(),
        }
