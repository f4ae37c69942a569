"""Test that nearest-neighbour search shuffles few rows and returns the same results regardless of sharding."""

import numpy as np
import pytest

from omicweave.operators import neighbours
from omicweave.operators.neighbours import NeighbourSearch, nearest_neighbours
from tests.builders import frame
from tests.comparison import assert_rows_equal
from tests.work import collect_stage_metrics


def make_unclustered_vectors(spark, n_items: int):
    """Return unclustered unit vectors as a DataFrame and a dense array. Each has block 0 and two random blocks."""
    rng = np.random.default_rng(0)
    dense = np.zeros((n_items, 200, 4))
    rows = []
    for n in range(n_items):
        blocks = [0, *sorted(rng.choice(np.arange(1, 200), 2, replace=False).tolist())]
        values = rng.normal(size=(3, 4))
        dense[n, blocks] = values / np.linalg.norm(values)
        rows.append((str(n), blocks, dense[n, blocks].ravel().tolist()))
    return (
        frame(spark, "item STRING, blocks ARRAY<BIGINT>, values ARRAY<DOUBLE>", rows),
        dense,
    )


def test_vectors_are_not_shuffled_once_per_probed_cell(spark):
    vectors, dense = make_unclustered_vectors(spark, 2_000)
    with collect_stage_metrics(spark) as metrics:
        actual = nearest_neighbours(
            vectors, NeighbourSearch(n_partners=1, recall=0.999)
        ).collect()
    points = dense.reshape(len(dense), -1)
    block_mask = dense.any(axis=2)
    cosines = points @ points.T - 2 * np.eye(len(points))
    pairs = [(int(row.item), int(row.partner)) for row in actual]
    assert len(set(pairs) & set(enumerate(cosines.argmax(axis=1)))) >= 0.97 * len(
        points
    )
    assert [row.similarity for row in actual] == pytest.approx(
        [cosines[pair] for pair in pairs]
    )
    assert [row.n_shared for row in actual] == [
        np.sum(block_mask[a] & block_mask[b]) for a, b in pairs
    ]
    assert metrics.rows_shuffled < (
        20 + spark.sparkContext.defaultParallelism / 6
    ) * len(points)


def test_shards_smaller_than_a_cell_return_same_neighbours(spark, configure):
    vectors = make_unclustered_vectors(spark, 300)[0]
    search = NeighbourSearch(max_sample_rows=5)
    expected = nearest_neighbours(vectors, search).collect()
    configure(neighbours.SHARD_BYTES.key, 2_000)
    assert_rows_equal(nearest_neighbours(vectors, search), expected)
