"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from omicweave.llm.chat_formatting import render_perspectives
from omicweave.llm.collocations import top_collocations, find_collocations
from omicweave.llm.decontamination import find_contamination
from omicweave.llm.exact_dedup import find_exact_duplicates
from omicweave.llm.line_dedup import remove_repeated_lines
from omicweave.llm.near_dedup import MinHash, find_near_duplicates
from omicweave.llm.packing import pack_documents
from omicweave.llm.passage_dedup import remove_repeated_passages
from omicweave.llm.prefix_trie import build_prefix_trie, with_ending_digests
from omicweave.llm.sharding import write_shards
from omicweave.llm.suffix_dedup import remove_repeated_bytes
from omicweave.llm.token_counts import count_tokens
from omicweave.llm.toxicity import SeverityModel
from omicweave.operators.joins import skew_join
from omicweave.sources.scratch import new_scratch_path

SHARD_BYTES = 64 << 20
TOKEN_LIMIT = 512
MAX_SEVERITY = 0.5
SEQUENCE_LENGTH = 2048
END_ID = 1
PHRASES_PER_LANGUAGE = 2000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on the labelled documents in ``data_dir``. Labels are binary: clean or toxic."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return SeverityModel.fit(_read_texts(spark, data_dir), labels, n_grades=2)


def list_packed_pieces(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, with its token ids and their checksum."""
    return pack_documents(docs, END_ID, SEQUENCE_LENGTH).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def list_shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the shared conversation prefixes and the tokens saved by sharing each, assuming one token per byte."""
    nodes = with_ending_digests(build_prefix_trie(turns, conversations))
    return nodes.withColumnRenamed("saved_bytes", "saved_tokens")


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text and return each document's shard assignment."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded_docs, manifest = write_shards(
        documents, output or new_scratch_path(spark, "shards"), SHARD_BYTES
    )
    assignments = sharded_docs.selectExpr(
        "doc_id", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    shards = manifest.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    return skew_join(assignments, shards, "shard").select(
        "doc_id", "n_bytes", *shards.columns
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than 512 tokens."""
    counts = count_tokens(_read_texts(spark, data_dir))
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.8 on word bigrams."""
    return find_near_duplicates(_read_texts(spark, data_dir), MinHash(shingle_words=2))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram match with a benchmark item, or a full match of a shorter item."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of text in an earlier document."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "n_removed > 0 AS has_repeats",
        "spans",
        "source_ids",
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, its grade, and whether it is rejected as toxic."""
    scored = train_severity_model(spark, data_dir).score(_read_texts(spark, data_dir))
    return scored.selectExpr(
        "doc_id", "severity", "grade", f"severity > {MAX_SEVERITY} AS toxic"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    return list_packed_pieces(_read_texts(spark, data_dir)).drop("ids")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have a word-level Jaccard similarity of at least 0.8 with an earlier line."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(_read_texts(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a training example from the perspective of each participant."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with the counts used to score them."""
    collocations = find_collocations(read_corpus_table(spark, data_dir, "documents"))
    count_exprs = [
        "frequency AS a",
        "left_frequency AS l",
        "right_frequency AS r",
        "n_corpus_words AS n",
    ]
    return top_collocations(collocations, PHRASES_PER_LANGUAGE).selectExpr(
        "lang", "rank", "phrase", *count_exprs, "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 100-byte substrings that also occur earlier, and hash the remainder."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
