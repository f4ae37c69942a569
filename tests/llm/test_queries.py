"""Integration tests for the queries and the corpus pipeline on realistic tables."""

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from omicweave.llm import definitions, queries
from tests.builders import frame
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    random_text,
    tokenize,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.fixture(scope="module")
def small_dir(sample_dir) -> str:
    return sample_dir.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return dict(
        queries.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "name",
    [
        "exact_duplicates",
        "near_duplicates",
        "benchmark_leaks",
        "repeated_lines",
        "phrase_collocations",
    ],
)
def test_query_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as conn:
        for view in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {view} AS FROM '{small_dir}/{view}.parquet'")
        expected = conn.sql(getattr(definitions, name.upper()))
        result = getattr(queries, name)(spark, small_dir)
        assert result.columns == list(expected.columns)
        assert_rows_equal(result, expected.fetchall())


def test_shard_totals_match_document_sizes(spark, small_dir, texts):
    assignments = queries.document_shards(spark, small_dir).collect()
    assert_rows_equal(
        [row[:2] for row in assignments],
        [(doc_id, len(text.encode())) for doc_id, text in texts.items()],
    )
    for row in assignments:
        sizes = [other.n_bytes for other in assignments if other.shard == row.shard]
        assert (row.shard_docs, row.shard_bytes) == (len(sizes), sum(sizes)) and sum(
            sizes
        ) <= queries.SHARD_BYTES


def test_repeated_passages_match_brute_force(spark, small_dir, texts):
    result = queries.repeated_passages(spark, small_dir).collect()
    removed = {
        (row.doc_id, position)
        for row in result
        for span in row.spans
        for position in range(*span)
    }
    expected = brute_force.duplicate_word_positions(list(texts.items()), 50, 5, 80)
    assert sorted(row.doc_id for row in result) == sorted(texts)
    assert removed <= expected and len(removed) >= 0.99 * len(expected) > 0


def test_toxicity_scores_agree_with_labels(spark, sample_dir):
    # The smaller scale factors have too few toxic examples to cover most of the toxic vocabulary.
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).collect()
    labels = dict(
        queries.read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    doc_ids = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id")
        .collect()
    )
    assert_rows_equal([row[:1] for row in scored], doc_ids)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.toxic == label
                    for row in scored
                    if labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )


def test_repeated_bytes_match_brute_force(spark, small_dir, texts):
    expected = []
    for doc_id, spans, kept_bytes in brute_force.remove_duplicate_bytes(
        list(texts.items()), 100
    ):
        n_bytes = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_bytes(spark, small_dir), expected)


def test_token_counts_and_packed_pieces_match_tokenizer(spark, small_dir, texts):
    ids_by_doc = {doc_id: tokenize(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 512)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows_equal(queries.token_counts(spark, small_dir), expected)

    pieces = queries.packed_pieces(spark, small_dir).collect()
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            np.array([*ids_by_doc[row.doc_id], 1], "<u4")[
                row.start : row.start + row.length
            ]
        )
    n_tokens = sum(row.length for row in pieces)
    assert n_tokens == sum(len(ids) + 1 for ids in ids_by_doc.values())
    assert len({row.sequence_id for row in pieces}) <= n_tokens // 2048 + 2


def test_each_non_system_turn_has_exactly_one_loss_span(spark, small_dir):
    turns = queries.read_corpus_table(spark, small_dir, "conversations").filter(
        "role != 'system'"
    )
    views = queries.chat_perspectives(spark, small_dir).collect()
    loss_targets = [
        (view.conv_id, view.speaker, view.text[start:end])
        for view in views
        for start, end in view.loss_spans
    ]
    assert_rows_equal(
        loss_targets,
        turns.selectExpr("conv_id", "role", "text || '<|im_end|>'").collect(),
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, list[list[tuple]]]:
    """Write a corpus that exercises every stage; return its path and the rows expected after each filter. The toxic words are synthetic."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text, leaked_text, exact_source, near_source, long_text = (
        random_text(rng, size, 500) for size in (30, 30, 100, 300, 100_000)
    )
    clean = [
        *((n, random_text(rng, 60, 500)) for n in range(200)),
        (None, "nameless"),
        (300, None),
        (301, long_text),
    ]
    toxic = [
        (400 + n, f"{random_text(rng, 60, 500)} vorplax zugzorp") for n in range(30)
    ]
    duplicates = [(500, exact_source.upper()), (501, exact_source), (299, "")]
    near_duplicates = [(503, apply_random_edits(rng, near_source, 2))]
    clean += [(501, exact_source), (502, near_source)]
    contaminated = [
        (504, f"Left {exact_source[:100]} «: {benchmark_text}. Right"),
        (505, leaked_text),
    ]

    rows = [
        (*row, "en", None, len(row[1] or ""))
        for row in [*clean, *toxic, *duplicates, *near_duplicates, *contaminated]
    ]
    frame(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n >= 400)) for n in [*range(150), *range(400, 420)]]
    frame(spark, "doc_id BIGINT, toxic INT", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame(
        spark, "item_id BIGINT, text STRING", [(0, benchmark_text), (1, leaked_text)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    remaining_by_stage = [
        [*duplicates, *near_duplicates, *contaminated],
        [*near_duplicates, *contaminated],
        contaminated,
        [(504, f"Left {exact_source[:100]} «: . Right")],
    ]
    return str(data_dir), [[*clean, *remaining] for remaining in remaining_by_stage]


def test_each_stage_filters_previous_stage_output(spark, planted, tmp_path):
    data_dir, expected = planted
    docs = with_conflicting_columns(
        queries.read_corpus_table(spark, data_dir, "documents")
    )
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected):
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert_rows_equal(
            docs.select("doc_id", "text", "n_chars"),
            [(*row, len(row[1] or "")) for row in rows],
        )
        assert_columns_preserved(docs.collect())


def test_pipeline_packs_only_cleaned_documents(spark, planted):
    data_dir, expected = planted
    token_totals = corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    assert_rows_equal(
        token_totals,
        [(doc_id, len(tokenize(text)) + 1) for doc_id, text in expected[-1]],
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, planted, stage):
    assert stage(spark, frame(spark, DOCUMENTS_SCHEMA, []), planted[0]).collect() == []
