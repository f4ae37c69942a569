"""Tests that the cost of loads, lookups and traversals scales with the rows involved, not the stored graph size."""

import shutil

import pyarrow.parquet as pq
import pytest

from omicweave.graph.catalog import REACTION_GRAPH
from omicweave.graph.neighbourhoods import search_neighbourhoods
from omicweave.graph.search import Hop, find_nodes, find_nodes_by_values, traverse
from omicweave.graph.store import (
    ROW_GROUP_BYTES,
    GraphStore,
    select_segments_to_compact,
)
from omicweave.operators.joins import MAX_BROADCAST_BYTES
from omicweave.operators.keyed import insert_if_absent
from omicweave.operators.sieve import MAX_PUSHDOWN_KEYS, KeySieve
from omicweave.plans.reactions import changes
from tests.builders import frame
from tests.comparison import assert_rows_equal
from tests.work import collect_stage_metrics

N_PROTEINS = 200_000


def nodes(spark, file_name: str, start: int, end: int):
    key_expr = f"'{file_name[:2]}' || id"
    name_exprs = [f"md5({key_expr}) AS node_name", f"sha1({key_expr}) AS gene_name"]
    return spark.range(start, end).selectExpr(
        f"'{file_name}' AS file_name",
        f"{key_expr} AS node_key",
        "id row_id",
        *name_exprs,
    )


def edges(spark, file_name: str, start: int, end: int, src: str, dst: str):
    endpoint_exprs = f"{src} AS src_key", f"{dst} AS dst_key"
    return spark.range(start, end).selectExpr(
        f"'{file_name}' AS file_name", *endpoint_exprs, "id AS row_id"
    )


def make_catalysis_edges(spark, start: int, end: int):
    """Build protein-to-reaction edges with four enzymes per reaction."""
    return edges(
        spark, "protein_to_reaction", start, end, "'pr' || id", "'re' || id DIV 4"
    )


@pytest.fixture(scope="module")
def large_folder(spark, tmp_path_factory):
    """Write a store with five reactions per pathway, split into many small row groups, and return its path."""
    folder = tmp_path_factory.mktemp("large") / "store"
    n_reactions = N_PROTEINS // 4
    sizes = {
        "proteins": N_PROTEINS,
        "reactions": n_reactions + 10_000,
        "pathways": n_reactions // 5,
    }
    proteins, reactions, pathways = (
        nodes(spark, name, 0, size) for name, size in sizes.items()
    )
    pathway_edges = edges(
        spark, "pathway_to_reaction", 0, n_reactions, "'pa' || id DIV 5", "'re' || id"
    )
    spark.conf.set(ROW_GROUP_BYTES.key, 200_000)
    try:
        rows = proteins.union(reactions).union(pathways), make_catalysis_edges(
            spark, 0, N_PROTEINS
        ).union(pathway_edges)
        changes.publish_load(GraphStore(spark, str(folder)), 1, *rows)
    finally:
        spark.conf.unset(ROW_GROUP_BYTES.key)
    return folder


@pytest.fixture
def store(spark, large_folder, tmp_path, configure):
    """Return a copy of the large store, disabling automatic broadcast joins to simulate one too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    return GraphStore(spark, str(shutil.copytree(large_folder, tmp_path / "store")))


@pytest.mark.parametrize(
    "pushed, broadcast", [(200, 0), (0, 1 << 20), (0, 240), (0, 0)]
)
def test_key_filter_keeps_all_matching_rows_with_every_strategy(
    spark, configure, pushed, broadcast
):
    configure(MAX_PUSHDOWN_KEYS.key, pushed)
    configure(MAX_BROADCAST_BYTES.key, broadcast)
    table = spark.range(3_000).selectExpr(
        "nullif(id DIV 3, 7) AS `a.b`", "string(id % 3) AS kind"
    )
    keys = spark.range(150).selectExpr(
        "int(nullif(id % 100 * 7, 14)) AS `a.b`", "string(id % 2) AS kind"
    )
    _, key_filter = KeySieve.over(keys, keys.columns)
    assert_rows_equal(
        key_filter.select(table),
        [(n * 7, str(n % 2)) for n in range(100) if n not in (1, 2)],
    )
    assert KeySieve.over(keys.limit(0), keys.columns)[1].select(table).collect() == []


def test_small_insert_does_not_shuffle_existing_rows(spark, store):
    with collect_stage_metrics(spark) as metrics:
        assert (
            insert_if_absent(
                spark.range(1_000_000), spark.range(999_950, 1_000_050), ["id"]
            ).count()
            == 1_000_050
        )
    assert metrics.rows_shuffled < 300


@pytest.mark.parametrize(
    "size, broadcast",
    [(100, 0), (8_000, 48_000)],
    ids=["few_keys", "too_many_to_broadcast"],
)
def test_shuffle_volume_scales_with_load_size(spark, store, configure, size, broadcast):
    configure(MAX_BROADCAST_BYTES.key, broadcast)
    start = N_PROTEINS - size // 2
    # Half of the proteins already exist, and the last ten edges reference missing proteins.
    rows = nodes(spark, "proteins", start, start + size), make_catalysis_edges(
        spark, start + 10, start + size + 10
    )
    with collect_stage_metrics(spark) as metrics:
        load = store.merge(REACTION_GRAPH, *rows)
    added_counts = {name: n for name, n in store.count_added(load).items() if n}
    assert added_counts == {"proteins": size // 2, "protein_to_reaction": size // 2}
    assert metrics.rows_shuffled < 20 * size


@pytest.mark.parametrize("column", ["product", "gene"])
def test_selective_name_lookup_reads_under_ten_percent_of_table(
    spark, store, large_folder, column
):
    files = large_folder.glob("reaction/nodes/*/file_name=proteins/*.parquet")
    assert sum(pq.ParquetFile(path).num_row_groups for path in files) > 30
    graph = store.open("reaction")
    target = nodes(spark, "proteins", 77, 78).first()
    value = target.node_name if column == "product" else target.gene_name
    with collect_stage_metrics(spark) as metrics:
        point_matches = find_nodes(graph, "Protein", **{column: value}).collect()
        batch_matches = find_nodes_by_values(
            graph, "Protein", column, frame(spark, "v STRING", [(value,)])
        ).collect()
    assert [row.node_key for row in point_matches + batch_matches] == ["pr77"] * 2
    assert metrics.rows_read < N_PROTEINS / 10


def test_single_key_traversal_avoids_full_scan_and_shuffle(spark, store):
    hops = [
        Hop("CATALYZES", "own"),
        Hop("INCLUDES", "pathway", backwards=True),
        Hop("INCLUDES", "other"),
    ]
    with collect_stage_metrics(spark) as metrics:
        paths = traverse(
            store.open("reaction"),
            "Protein",
            "start",
            hops,
            frame(spark, "key STRING", [("pr41",)]),
        )
        assert_rows_equal(
            paths, [("pr41", "re10", "pa2", f"re{n}") for n in range(10, 15)]
        )
    assert metrics.rows_shuffled < 100 and metrics.rows_read < N_PROTEINS / 3


def test_neighbourhood_search_avoids_full_scan_and_shuffle(spark, store):
    term = nodes(spark, "proteins", 41, 42).select("gene_name")
    with collect_stage_metrics(spark) as metrics:
        results = search_neighbourhoods(store.open("reaction"), term, 3).collect()
    distances = {"pr41": 0, "re10": 1, "pr40": 2, "pr42": 2, "pr43": 2, "pa2": 2} | {
        f"re{n}": 3 for n in range(11, 15)
    }
    assert {row.node_key: row.distance for row in results} == distances
    assert max(row.first_path for row in results) == [
        "Protein:pr41",
        "Reaction:re10",
        "Protein:pr43",
    ]
    assert metrics.rows_shuffled < 300 and metrics.rows_read < N_PROTEINS


def test_publishing_small_load_shuffles_and_writes_few_rows(spark, store):
    enzyme_edge = edges(spark, "protein_to_reaction", 0, 1, "'pr0'", "'re1'")
    pathway_edge = edges(spark, "pathway_to_reaction", 1, 2, "'pa9'", "'re1'")
    with collect_stage_metrics(spark) as metrics:
        changes.publish_load(store, 2, None, enzyme_edge.union(pathway_edge))
    expected = [
        (2, "pa0", "Protein", "pr0", 1, 2),
        *((2, "pa9", "Protein", f"pr{n}", 0, 1) for n in (0, 4, 5, 6, 7)),
    ]
    assert_rows_equal(
        changes.read_pathway_changes(store).filter("load_no = 2"), expected
    )
    assert metrics.rows_shuffled < 300 and metrics.rows_written < 100


def test_compaction_skips_large_segment_and_merges_small_ones(spark, store):
    (large_segment,) = store.manifest("reaction").segments("nodes")
    for n in range(N_PROTEINS, N_PROTEINS + 12):
        store.merge(REACTION_GRAPH, nodes(spark, "proteins", n, n + 1), None)
    with collect_stage_metrics(spark) as metrics:
        compacted = store.compact("reaction").manifest
    assert metrics.rows_written == 12 and compacted.segments("nodes")[:-1] == [
        large_segment
    ]
    assert store.compact(
        "reaction"
    ).manifest.version == compacted.version and compacted.is_current(
        changes.SUPPORT_TABLE
    )
    assert len(store.compact("reaction", full=True).manifest.segments("nodes")) == 1
    assert store.open("reaction").table("Protein").count() == N_PROTEINS + 12


def test_compacting_after_every_load_bounds_segment_count_and_write_amplification():
    sizes, n_rewritten = {"large": 1_000_000}, 0
    for load_no in range(5_000):
        sizes[f"load {load_no}"] = 1
        if tier := select_segments_to_compact(sizes):
            sizes[f"merge {load_no}"] = sum(map(sizes.pop, tier))
            n_rewritten += sizes[f"merge {load_no}"]
        assert "large" in sizes and len(sizes) <= 7
    assert n_rewritten < 20 * 5_000
