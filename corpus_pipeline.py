"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last returns the retained rows with the input columns.
All stages accept an empty DataFrame, and extra columns are passed through unchanged.
Texts are never truncated, so a worker needs enough memory for about 40 times the size of a single text.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from omicweave.llm.decontamination import remove_contamination
from omicweave.llm.exact_dedup import drop_exact_duplicates
from omicweave.llm.near_dedup import drop_near_duplicates
from omicweave.llm.queries import (
    MAX_SEVERITY,
    list_packed_pieces,
    read_corpus_table,
    train_severity_model,
)
from omicweave.sources.scratch import IterationState


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a severity model trained on the ``labels`` table.

    Null and empty texts are scored as non-toxic. Duplicate rows are either all kept or all dropped.
    """
    return train_severity_model(spark, sf_dir).drop_toxic(docs, MAX_SEVERITY)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts are treated as equal. Fully duplicated rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (0.8 similarity on five-word shingles) and keep the smallest id in each cluster.

    Texts with no words never match other texts. At most one copy of a fully duplicated row is kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, drop documents with little remaining text, and recompute ``n_chars``.

    A null text stays null and keeps its ``n_chars``. Duplicate rows are processed identically.
    """
    cleaned = remove_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, pack them into sequences, and return the packed segments.

    A null text produces only the end-of-text token. Duplicate rows are packed once per occurrence.
    """
    return list_packed_pieces(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is materialized to shared storage, then the previous result and the stage's temp tables are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance_by(partial(stage, spark, docs, sf_dir))
    return docs
