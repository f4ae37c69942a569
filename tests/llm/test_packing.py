import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from omicweave.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    pack_stream,
)
from tests.llm.corpora import (
    documents,
    random_adversarial_text,
    random_text,
    tokenize,
    with_conflicting_columns,
)


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def concat_token_ids(rows: list, key_col: str, offset_col: str) -> dict[int, list[int]]:
    """Concatenate the token IDs of each document or sequence, asserting that its pieces are contiguous."""
    ids_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert (
            row[offset_col] == len(ids_by_key[row[key_col]])
            and row.length == len(decode_token_ids(row)) > 0
        )
        ids_by_key[row[key_col]] += decode_token_ids(row)
    return ids_by_key


def test_packer_chooses_fill_level_that_minimizes_sum_of_squares():
    rng, packer, level_counts = random.Random(0), SumOfSquaresPacker(30), Counter()
    for size in (rng.randrange(1, 31) for _ in range(2_000)):
        candidates = sorted(
            (level for level in [0, *level_counts] if level + size <= 30), reverse=True
        )
        outcomes = [
            level_counts - Counter([level]) + Counter({level + size: level + size < 30})
            for level in candidates
        ]
        best = min(
            outcomes, key=lambda counts: sum(count**2 for count in counts.values())
        )
        is_full = candidates[outcomes.index(best)] + size == 30
        assert (packer.place(Piece(0, 0, np.zeros(size), size)) is not None) == is_full
        level_counts = best
    assert (
        Counter(
            sum(len(piece.ids) for piece in sequence) for sequence in packer.close(30)
        )
        == level_counts
    )


def test_long_stream_needs_little_padding_without_splitting():
    sizes = np.random.default_rng(0).integers(1, 80, 5_000)
    sequences = list(
        pack_stream(
            (Piece(0, 0, np.zeros(size), size) for size in sizes), 100, max_padding=100
        )
    )
    assert (
        sum(map(len, sequences)) == len(sizes)
        and sizes.sum() / (100 * len(sequences)) > 0.99
    )


def test_each_lane_gets_its_own_partition_despite_few_shuffle_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    duplicate_docs = documents(spark, [(7, "same text " * 10)] * 1_000)
    pieces = pack_documents(duplicate_docs, 1, 128, lane_bytes=10_000)
    assignments = pieces.selectExpr(
        "spark_partition_id() AS task", "shiftright(sequence_id, 32) AS lane"
    ).collect()
    sizes = Counter(map(tuple, assignments))
    assert (
        sorted(sizes) == [(lane, lane) for lane in range(12)]
        and max(sizes.values()) < 125
    )


@pytest.mark.parametrize(
    "max_padding, lane_bytes", [(0, 1 << 20), (3, 20_000), (128, 20_000)]
)
def test_documents_round_trip_through_packing(spark, max_padding, lane_bytes):
    rng = random.Random(1)
    rows = [
        (doc_id, random_adversarial_text(rng, rng.randrange(90)))
        for doc_id in range(400)
    ]
    pieces = pack_documents(
        documents(spark, rows), 1, 128, None, max_padding, lane_bytes
    )
    result = pieces.collect()
    assert concat_token_ids(result, "doc_id", "start") == {
        doc_id: [*tokenize(text), 1] for doc_id, text in rows
    }
    assert all(
        row.doc_tokens == len(tokenize(rows[row.doc_id][1])) + 1 for row in result
    )
    assert max_padding < 128 or all(row.start % 128 == 0 for row in result)

    sequences = concat_token_ids(result, "sequence_id", "offset")
    underfilled_per_lane = Counter(
        sequence_id >> 32
        for sequence_id, ids in sequences.items()
        if len(ids) < 128 - max_padding
    )
    assert max(map(len, sequences.values())) == 128 and set(
        underfilled_per_lane.values()
    ) <= {1}
    assembled = assemble_sequences(pieces, 7, 128).collect()
    assert {row.sequence_id: decode_token_ids(row) for row in assembled} == {
        sequence_id: ids + [7] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 100_000)
    rows = [(None, "a b"), (1, None), (2, ""), (3, long_text), *[(4, "again")] * 3_000]
    result = pack_documents(
        with_conflicting_columns(documents(spark, rows)), 70_000, lane_bytes=100_000
    ).collect()
    duplicates = [row for row in result if row.doc_id == 4]
    assert [decode_token_ids(row) for row in duplicates] == [
        [*tokenize("again"), 70_000]
    ] * 3_000
    assert max(Counter(row.sequence_id >> 32 for row in duplicates).values()) < 1_000
    ids_by_doc = concat_token_ids(
        [row for row in result if row.doc_id != 4], "doc_id", "start"
    )
    assert ids_by_doc == {
        doc_id: [*tokenize(text), 70_000] for doc_id, text in rows[:4]
    }


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), 1).collect() == []


def test_assembled_sequences_include_piece_offsets(spark):
    pieces = pack_documents(documents(spark, [(1, "a b c"), (2, "d")]), 1, 16)
    (sequence,) = assemble_sequences(pieces, 0, 16).collect()
    lengths = [row.length for row in pieces.orderBy("offset").collect()]
    assert [*sequence.offsets, sequence.n_tokens] == list(
        accumulate(lengths, initial=0)
    )
