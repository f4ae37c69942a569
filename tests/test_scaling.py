"""Tests for the query plan properties that jobs need to scale to large and skewed data."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from omicweave.graph.catalog import REACTION_GRAPH
from omicweave.graph.model import PropertyGraph
from omicweave.graph.search import Hop, traverse
from omicweave.operators.gather import repartition_by_key_size
from omicweave.operators.joins import (
    JOIN_TILE_ROWS,
    many_to_many_skew_join,
    skew_join,
    skew_join_condition,
)
from omicweave.operators.kernels import map_groups
from omicweave.sources.scratch import IterationState, materialize, new_scratch_path
from tests.builders import get_executed_plan
from tests.comparison import assert_rows_equal


@pytest.fixture
def hot_rows(spark, configure):
    """Return a DataFrame where a third of the rows share one key, with broadcasts off and low skew thresholds."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_joining_to_aggregate(hot_rows, how):
    counts_df = hot_rows.groupBy("key").count()
    plain_df = hot_rows.join(counts_df, "key", how).distinct()
    skew_df = skew_join(hot_rows, counts_df, "key", how).distinct()
    assert "skew=true" not in get_executed_plan(plain_df)
    assert "skew=true" in get_executed_plan(skew_df)
    assert sorted(skew_df.collect()) == sorted(plain_df.collect())


def test_skew_join_condition_splits_hot_key(hot_rows):
    counts_df = hot_rows.groupBy("key").count().withColumnRenamed("key", "other")
    assert "skew=true" in get_executed_plan(
        counts_df.join(hot_rows, skew_join_condition("other", "key"))
    )


def test_many_to_many_skew_join_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    left, right = (
        spark.range(9_000).selectExpr("IF(id < 4000, -1, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    summary_exprs = ["count(*) AS n_rows", "bit_xor(xxhash64(key, a, b)) AS checksum"]
    joined_df = many_to_many_skew_join(left, right, "key")
    assert (
        joined_df.selectExpr(summary_exprs).collect()
        == left.join(right, "key").selectExpr(summary_exprs).collect()
    )
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(n_rows for _, n_rows in partition_counts) < 4_000 * 4_000 / 8


def test_traverse_distributes_paths_through_hub_node_across_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    edges_df = spark.range(3_000).selectExpr(
        "'protein_to_reaction' file_name", "'hub' src_key", "string(id) dst_key"
    )
    hops = [Hop("CATALYZES", "protein", backwards=True), Hop("CATALYZES", "partner")]
    paths_df = traverse(
        PropertyGraph(REACTION_GRAPH, None, edges_df.coalesce(1)),
        "Reaction",
        "reaction",
        hops,
    )
    partition_sizes = [
        n_rows
        for _, n_rows in paths_df.selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 3_000**2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_many_to_many_skew_join_keeps_duplicates_and_keys_beyond_hot_key_limit(
    spark, configure
):
    configure(JOIN_TILE_ROWS.key, 2)
    configure("spark.sql.shuffle.partitions", 1)
    left = spark.range(300).selectExpr("nullif(id % 30, 0) AS key", "id % 4 AS a")
    right = spark.range(100).selectExpr("nullif(id % 40, 1) AS key", "id % 3 AS b")
    assert_rows_equal(
        many_to_many_skew_join(left, right, "key"), left.join(right, "key").collect()
    )


@pytest.mark.parametrize("join", [skew_join, many_to_many_skew_join])
@pytest.mark.parametrize(
    "kinds", [("int", "bigint"), ("double", "int"), ("bigint", "double")]
)
def test_skew_joins_support_mixed_key_types_and_quoted_column_names(spark, join, kinds):
    left, right = (
        spark.range(5).selectExpr(f"{dtype}(id) AS `the key`", f"id AS {dtype}")
        for dtype in kinds
    )
    assert_rows_equal(
        join(left, right, "the key").select(*kinds), [(n, n) for n in range(5)]
    )


def test_map_groups_passes_complete_groups_across_batch_boundaries(spark):
    def count_group_rows(batches):
        for batch in batches:
            yield {"n_rows": np.bincount(batch["group"])}

    df = spark.range(60_000).selectExpr(
        "id % 20 AS key", "repeat('x', 1000) AS ballast"
    )
    assert_rows_equal(
        map_groups(df, ["key"], count_group_rows, "n_rows BIGINT"), [(3_000,)] * 20
    )


def test_repartition_by_key_size_colocates_small_keys_and_splits_hot_key(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id % 100) AS key", "id"
    )
    repartitioned_df = repartition_by_key_size(df, "key", "id", 500).selectExpr(
        "key", "spark_partition_id() AS task"
    )
    partitions_per_key = Counter(
        row.key for row in repartitioned_df.distinct().collect()
    )
    assert partitions_per_key.pop(-1) > 4 and set(partitions_per_key.values()) == {1}
    assert repartitioned_df.count() == 30_000


def test_iteration_state_keeps_only_latest_state(spark, tmp_path):
    state = IterationState()
    first_df, _ = state.advance(spark.range(3))
    first_files = first_df.inputFiles()
    second_df, metrics = state.advance(
        first_df.selectExpr("id + 1 AS id"), total="sum(id)"
    )
    assert metrics == {"total": 6}
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]
    assert not any(
        tmp_path.joinpath(path.removeprefix("file://")).exists() for path in first_files
    )


def test_advance_by_deletes_only_tables_created_by_the_step(spark, tmp_path):
    input_df = materialize(spark.range(3))
    step_files = []

    def step():
        doubled_df = materialize(input_df.selectExpr("2 * id AS id"))
        step_files.extend(doubled_df.inputFiles())
        return doubled_df

    assert_rows_equal(IterationState().advance_by(step), [(0,), (2,), (4,)])
    assert step_files and not any(
        tmp_path.joinpath(path.removeprefix("file://")).exists() for path in step_files
    )
    assert input_df.count() == 3


def test_materialize_leaves_spark_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    materialize(spark.range(3).distinct())
    assert spark.conf.getAll == original_conf


def test_new_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
