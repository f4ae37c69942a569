import random
from os.path import commonprefix

import numpy as np
import pytest

from omicweave.llm.arrays import Ragged
from omicweave.llm.prefix_trie import (
    SHARD_TURNS,
    build_prefix_trie,
    sort_paths,
    with_ending_digests,
)
from tests.builders import frame
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
# All turns in this module are synthetic.
SAMPLE_TURNS = [
    ("user", "hi"),
    ("use", "rhi"),
    ("assistant", "hi"),
    ("user", "grüß dich"),
    ("", ""),
]


def make_trie(spark, conversations: dict[int, list]):
    rows = [
        (conv_id, 3 * n - 5, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return build_prefix_trie(
        frame(spark, TURNS_SCHEMA, rows),
        frame(spark, "conv_id BIGINT", zip(conversations)),
    )


def test_sorts_paths_of_widely_varying_lengths():
    rng = random.Random(0)
    sizes = rng.choices([0, 1, 15, 16, 17, 32, 200], k=300)
    paths = [[0] * size + rng.choices(range(3), k=rng.randrange(3)) for size in sizes]
    order, lcp_lengths = sort_paths(
        Ragged.of_sizes(np.array(sum(paths, [])), np.array(list(map(len, paths))))
    )
    assert order.tolist() == sorted(range(len(paths)), key=paths.__getitem__)
    assert lcp_lengths[1:].tolist() == [
        len(commonprefix([paths[a], paths[b]])) for a, b in zip(order, order[1:])
    ]


@pytest.mark.parametrize("n_tasks, shard_turns", [(1, 200_000), (8, 200_000), (8, 15)])
def test_nodes_are_independent_of_sharding(spark, configure, n_tasks, shard_turns):
    configure("spark.sql.shuffle.partitions", n_tasks)
    configure(SHARD_TURNS.key, shard_turns)
    rng = random.Random(n_tasks + shard_turns)
    conversations = {
        conv_id: [SAMPLE_TURNS[0]] * rng.choice([0, 0, 0, 2, 40])
        + rng.choices(SAMPLE_TURNS, k=rng.randrange(5))
        for conv_id in rng.sample(range(-100, 2_000), 200)
    }
    assert_rows_equal(
        with_ending_digests(make_trie(spark, conversations)),
        brute_force.trie_nodes(conversations),
    )


def test_heavily_duplicated_conversation_is_spread_across_shards(spark):
    conversations = {
        n: [SAMPLE_TURNS[0], ("assistant", f"answer {n % 2 and n}")]
        for n in range(2_000)
    }
    trie = make_trie(spark, conversations)
    assert max(len(row.conv_ids) for row in trie.endings.collect()) < 500
    assert_rows_equal(with_ending_digests(trie), brute_force.trie_nodes(conversations))


def test_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 1, "", ""),
        (2, 2, "user", long_text),
        (2, 2, "user", long_text),
    ]
    trie = build_prefix_trie(
        with_conflicting_columns(
            frame(spark, TURNS_SCHEMA, [*rows, (None, 0, "user", "alone")])
        )
    )
    expected_nodes = [
        (1, 0, None, 3, 2, 2, 3_000_000),
        (1, 1, 1, 2, 1, 1, 3_000_000),
        (1, 2, 1, 2, 1, 1, 3_000_000),
        (2, 3, 1, 1, 0, 1, 0),
        (None, 1, 1, 1, 0, 1, 0),
    ]
    assert_rows_equal(trie.nodes, expected_nodes)
    assert_rows_equal(
        trie.endings, [(1, 2, [1], 1), (2, 3, [2], 1), (None, 1, [None], 1)]
    )
    assert with_ending_digests(trie).count() == len(expected_nodes)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert_rows_equal(
        build_prefix_trie(frame(spark, TURNS_SCHEMA, rows)).nodes.select(
            "depth", "n_convs"
        ),
        [(0, 2), (1, 2), (2, 2)],
    )


@pytest.mark.parametrize("conversations", [{}, {7: [], 10: []}])
def test_empty_turns_table(spark, conversations):
    assert_rows_equal(
        with_ending_digests(make_trie(spark, conversations)),
        brute_force.trie_nodes(conversations),
    )
