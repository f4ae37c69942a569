import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from omicweave.llm.sharding import assign_shards, write_shards
from tests.builders import get_executed_plan
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


def split_by_bit_prefix(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if sum(size for *_, size in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: prefix for doc_id, *_ in rows}
    zero_branch, one_branch = (
        split_by_bit_prefix(
            [row for row in rows if row[1].startswith(child_prefix)],
            max_bytes,
            child_prefix,
        )
        for child_prefix in (f"{prefix}0", f"{prefix}1")
    )
    return zero_branch | one_branch


@pytest.mark.parametrize("limit", [100, 3_000, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    rng = random.Random(0)
    docs = documents(
        spark,
        [
            (doc_id, "x" * rng.choice([0, 60, 60, 60, 99, 150]))
            for doc_id in range(1_000)
        ],
    )
    hashed_rows = docs.selectExpr(
        "doc_id", "lpad(bin(xxhash64(doc_id, text)), 64, '0')", "octet_length(text)"
    ).collect()
    prefixes = split_by_bit_prefix(hashed_rows, limit)
    sharded_docs, manifest = assign_shards(docs, limit)
    assert_rows_equal(
        sharded_docs.drop("text"),
        [(doc_id, int(f"1{bits}", 2)) for doc_id, bits in prefixes.items()],
    )

    sizes = Counter()
    counts = Counter(prefixes.values())
    for doc_id, _, size in hashed_rows:
        sizes[prefixes[doc_id]] += size
    expected = [
        (len(bits), bits, n, sizes[bits], sizes[bits] > limit)
        for bits, n in counts.items()
    ]
    assert_rows_equal(manifest.drop("shard"), expected)


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    def get_shard_assignments(n_docs: int) -> dict[int, str]:
        docs = spark.range(n_docs).selectExpr("id AS doc_id", "'the same text' AS text")
        return dict(
            assign_shards(docs, 900)
            .documents.selectExpr("doc_id", "bin(shard)")
            .collect()
        )

    before = get_shard_assignments(1_000)
    after = get_shard_assignments(1_100)
    assert all(after[doc_id].startswith(bits) for doc_id, bits in before.items())
    assert 0 < sum(after[doc_id] != bits for doc_id, bits in before.items()) < 1_000


def test_edge_case_rows_round_trip_with_one_file_per_shard(spark, tmp_path):
    rows = [
        (None, None),
        (None, "é" * 5),
        (1, ""),
        (2, "long" * 500_000),
        (3, "abcd"),
        (3, "efgh"),
    ]
    rows += [(4, "same")] * 30 + [(5, "too long alone")] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    written, manifest = write_shards(docs, str(tmp_path), 10)
    assert_rows_equal(written.select("doc_id", "text"), rows)
    assert_columns_preserved(written.collect(), replaced=("shard",))
    assert_rows_equal(
        manifest.filter("n_bytes > 10").select("n_docs", "oversized"), [(1, True)] * 3
    )
    assert len(list(tmp_path.glob("documents/*/*.parquet"))) == manifest.count()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, str(tmp_path), 10)


def test_empty_input(spark, tmp_path):
    assert [
        df.collect() for df in write_shards(documents(spark, []), str(tmp_path), 10)
    ] == [[], []]


def test_shard_assignment_avoids_python_udfs_and_text_shuffle(spark):
    plan = get_executed_plan(
        assign_shards(
            spark.range(99).selectExpr("id AS doc_id", "'abc' AS text"), 50
        ).documents
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )
