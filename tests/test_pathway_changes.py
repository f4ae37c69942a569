import pytest

from omicweave.graph.catalog import REACTION_GRAPH
from omicweave.graph.neighbourhoods import search_neighbourhoods
from omicweave.graph.store import GraphStore
from omicweave.plans.reactions import changes
from tests.builders import frame, make_reaction_import_view
from tests.comparison import assert_rows_equal

NODES = [
    (1, "pathways", "W"),
    (1, "reactions", "R"),
    (1, "reactions", "S"),
    (1, "metabolites", "M"),
]
NODES += [(2, "proteins", "P"), (2, "proteins", None)]
EDGES = [
    (1, "pathway_to_reaction", "W", "R", None),
    (1, "reaction_to_metabolite", "R", "M", "substrate"),
    (1, "reaction_to_metabolite", "S", "M", "product"),
    (1, "protein_to_reaction", "P", "R", None),
    (2, "pathway_to_reaction", "W", "S", None),
    (2, "protein_to_reaction", "P", "S", None),
]
SECOND_LOAD = [(2, "W", "Metabolite", "M", 1, 2), (2, "W", "Protein", "P", 0, 1)]


@pytest.fixture
def store(spark, tmp_path):
    return GraphStore(spark, str(tmp_path))


def get_graph_tables_for_load(spark, load_no: int) -> list:
    view = make_reaction_import_view(spark, NODES, EDGES)
    return [
        table.filter(f"load_no = {load_no}")
        for table in (view.node_rows, view.edge_rows)
    ]


def test_change_log_is_consistent_after_crash_replay_and_compaction(
    spark, store, monkeypatch
):
    def fail_publish(*_):
        raise OSError("stopped between writing and publishing")

    changes.publish_load(store, 1, *get_graph_tables_for_load(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "publish", fail_publish)
        changes.publish_load(store, 2, *get_graph_tables_for_load(spark, 2))
    assert_rows_equal(
        changes.read_pathway_changes(store), [(1, "W", "Metabolite", "M", 0, 1)]
    )

    loads = [
        changes.publish_load(store, 2, *get_graph_tables_for_load(spark, 2))
        for _ in range(2)
    ]
    assert [(load.manifest.version, load.n_rejected) for load in loads] == [
        (2, 1),
        (2, 1),
    ]
    store.compact("reaction")
    assert_rows_equal(
        changes.read_pathway_changes(store),
        [(1, "W", "Metabolite", "M", 0, 1), *SECOND_LOAD],
    )
    assert_rows_equal(
        changes.read_pathway_members(store),
        [("W", "Metabolite", "M", 2), ("W", "Protein", "P", 1)],
    )


def test_publish_load_accounts_for_data_merged_by_another_loader(spark, store):
    store.merge(REACTION_GRAPH, *get_graph_tables_for_load(spark, 1))
    changes.publish_load(store, 2, *get_graph_tables_for_load(spark, 2))
    assert_rows_equal(changes.read_pathway_changes(store), SECOND_LOAD)


def test_search_counts_shortest_paths_and_stops_when_graph_is_exhausted(spark):
    graph = make_reaction_import_view(spark, NODES, EDGES)
    graph.node_rows = graph.node_rows.withColumn("node_name", graph.node_rows.node_key)
    terms = frame(spark, "term STRING", [("W",), ("W",), ("w",), (None,)])
    assert_rows_equal(
        search_neighbourhoods(graph, terms, 0),
        [("W", "Pathway", "W", 0, 1, ["Pathway:W"])],
    )
    two_hop_rows = [
        ("W", "Metabolite", "M", 2, 2, ["Pathway:W", "Reaction:R", "Metabolite:M"]),
        ("W", "Protein", "P", 2, 2, ["Pathway:W", "Reaction:R", "Protein:P"]),
    ]
    assert_rows_equal(
        search_neighbourhoods(graph, terms, 1_000).filter("distance > 1"), two_hop_rows
    )
    with pytest.raises(ValueError, match="radius"):
        search_neighbourhoods(graph, terms, -1)
