from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from omicweave.graph import deliveries
from omicweave.graph.catalog import METABOLITE_CLASS, METABOLITE_GRAPH, REACTION_GRAPH
from omicweave.graph.import_files import load_import_folder
from omicweave.graph.schema import GraphSchema, NodeSpec
from omicweave.graph.search import Hop, find_nodes, find_nodes_by_values, traverse
from omicweave.graph.store import GraphStore, NullKeyError
from omicweave.operators.reshape import MissingColumnsError
from omicweave.plans.graphs.listings import list_graph_compact
from omicweave.plans.inputs import load_metabolite_graph
from omicweave.plans.knowledge.queries import export_pathway_subgraph
from omicweave.plans.knowledge.subgraph import extract_pathway_subgraph
from omicweave.plans.reactions.pathways import summarize_pathway_metabolites
from tests.builders import (
    get_executed_plan,
    frame,
    make_reaction_import_view,
    write_lines,
)
from tests.comparison import assert_rows_equal

METABOLITE_HEADER = "metabolite_id,metabolite_name,chemical_formula,molecular_weight"
IMPORT_FILES = {
    "metabolites": [
        METABOLITE_HEADER,
        "M1,water,H2O,18.015",
        "M1,other,X,1",
        'M2,"",,abc',
    ],
    "reactions": ["reaction_name,reaction_id", '"two\nlines, ""quoted""",R1'],
    "pathways": [",pathway_id", "0,PW1"],
    "proteins": ["\ufeffprotein_id,unused,product_name,gene_name\r", "Q1,x,NaN,abcD\r"],
    "reaction_to_metabolite": [
        "reaction_id,metabolite_id,role",
        "R1,M1,substrate",
        "R1,M1,product",
        "R1,M2,",
        "R1,M2,product",
        "R1,M3,substrate",
        ",M1,product",
    ],
    "pathway_to_reaction": ["pathway_id,reaction_id", "PW1,R1", "PW1,R1"],
    "protein_to_reaction": ["protein_id,reaction_id", "Q1,R1", "q1,R1"],
}


def write_import_files(folder, **overrides):
    for name, lines in (IMPORT_FILES | overrides).items():
        write_lines(folder / f"{name}.csv", *lines)
    return str(folder)


@pytest.fixture(scope="module")
def graph(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("graph")
    load_import_folder(
        spark, REACTION_GRAPH, write_import_files(folder / "in"), f"{folder}/store"
    )
    return GraphStore(spark, f"{folder}/store").open("reaction")


@pytest.fixture
def store(spark, tmp_path):
    return GraphStore(spark, f"{tmp_path}/store")


def test_load_keeps_first_row_per_key_and_drops_dangling_edges(graph):
    assert_rows_equal(
        graph.table("Metabolite"),
        [("M1", "water", "H2O", 18.015), ("M2", "", None, None)],
    )
    assert_rows_equal(graph.table("Reaction"), [("R1", 'two\nlines, "quoted"')])
    assert_rows_equal(graph.table("Pathway"), [("PW1", None)])
    assert_rows_equal(
        graph.table("CONTAINS"), [("R1", "M1", "substrate"), ("R1", "M2", None)]
    )
    assert_rows_equal(graph.table("CATALYZES"), [("Q1", "R1")])
    assert_rows_equal(
        summarize_pathway_metabolites(graph), [("PW1", "M1", 1), ("PW1", "M2", 1)]
    )


def test_lookup_filters_are_pushed_down_to_scan(graph, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    assert_rows_equal(
        find_nodes(graph, "Protein", gene_name="abcD", node_name="NaN"),
        [("Q1", "NaN", "abcD")],
    )
    assert_rows_equal(find_nodes(graph, "Protein", gene_name="ABCD"), [])
    plan = get_executed_plan(find_nodes(graph, "Metabolite", node_key="M2"))
    assert "EqualTo(node_key,M2)" in plan and "= metabolites)], PushedFilters" in plan
    with pytest.raises(MissingColumnsError):
        find_nodes(graph, "Reaction", gene_name="abcD")


def test_lookups_accept_import_file_column_names(spark, graph):
    water = ("M1", "water", "H2O", 18.015)
    keys = frame(spark, "id STRING", [("M1",)])
    assert_rows_equal(
        find_nodes(graph, "Metabolite", metabolite_id="M1", metabolite_name="water"),
        [water],
    )
    assert_rows_equal(
        find_nodes_by_values(graph, "Metabolite", "metabolite_id", keys), [water]
    )


def test_load_writes_files_with_disjoint_key_ranges(spark, store, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = spark.range(5_000).selectExpr(
        "'proteins' AS file_name", "concat('P', id) AS node_key", "id AS row_id"
    )
    store.merge(REACTION_GRAPH, rows, None)
    keys_per_file = sorted(
        pq.ParquetFile(path).read()["node_key"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    )
    assert len(keys_per_file) > 4 and all(
        max(earlier) < min(later) for earlier, later in pairwise(keys_per_file)
    )


def test_merge_load_is_idempotent(spark, store):
    rows = make_reaction_import_view(
        spark, [(1, "proteins", "Q"), (1, "proteins", None), (2, "proteins", None)], []
    )
    for load_no in (1, 2):
        deliveries.merge_load(store, rows, load_no)
        manifest = store.manifest("reaction")
        deliveries.merge_load(store, rows, load_no)
        assert store.manifest("reaction") == manifest
    assert_rows_equal(
        store.rejected_rows("reaction").select("load_no", "row_id"), [(1, 1), (2, 2)]
    )


def test_null_keys_in_single_column_file_are_each_reported_once(spark, tmp_path, store):
    schema = METABOLITE_GRAPH.part("Metabolite")
    write_lines(tmp_path / "in/metabolites.csv", "ramp_id", "A", "", "B", "")
    with pytest.raises(NullKeyError, match="2 node rows"):
        load_import_folder(spark, schema, f"{tmp_path}/in", store.path, strict=True)
    loads = [
        load_import_folder(spark, schema, f"{tmp_path}/in", store.path)
        for _ in range(2)
    ]
    assert [(load.manifest.version, load.n_rejected) for load in loads] == [
        (1, 2),
        (1, 2),
    ]
    assert store.rejected_rows("metabolite").count() == 2

    write_lines(tmp_path / "in/metabolites.csv", "ramp_id", "", "", "")
    load_import_folder(spark, schema, f"{tmp_path}/in", store.path)
    assert store.rejected_rows("metabolite").count() == 3


def test_key_lookup_scans_small_fraction_of_table(spark, store, configure):
    configure("spark.sql.shuffle.partitions", 2)
    rows = spark.range(600_000).selectExpr(
        "'proteins' AS file_name", "concat('P', id) AS node_key", "id AS row_id"
    )
    store.merge(REACTION_GRAPH, rows, None)
    matches = find_nodes(store.open("reaction"), "Protein", node_key="P345678")
    assert len(matches.collect()) == 1
    scan = matches._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 60_000


def test_traverse_supports_both_directions_and_validates_hops(spark, graph):
    hops = [Hop("CONTAINS", "reaction", backwards=True), Hop("CONTAINS", "partner")]
    start_keys = frame(spark, "key STRING", [("M2",), ("M2",), ("absent",)])
    assert_rows_equal(
        traverse(graph, "Metabolite", "start", hops, start_keys),
        [("M2", "R1", "M1"), ("M2", "R1", "M2")],
    )
    assert_rows_equal(traverse(graph, "Metabolite", "start", []), [("M1",), ("M2",)])
    with pytest.raises(ValueError, match="backwards from Pathway"):
        traverse(graph, "Pathway", "start", hops)


def test_ambiguous_edge_type_requires_qualified_name():
    assert METABOLITE_GRAPH.edge("Sample-MATCHES_TO-Experiment").file_name == "part_of"
    with pytest.raises(KeyError, match="Sample-MATCHES_TO-Experiment"):
        METABOLITE_GRAPH.edge("MATCHES_TO")


def test_incremental_loads_are_insert_only(spark, tmp_path, store):
    load_import_folder(
        spark, REACTION_GRAPH, write_import_files(tmp_path / "first"), store.path
    )
    before = store.open("reaction")
    metabolites = [
        METABOLITE_HEADER,
        "M1,changed,Y,2",
        "M3,urea,CH4N2O,60.06",
        ",nameless,Z,3",
    ]
    later_folder = write_import_files(tmp_path / "later", metabolites=metabolites)

    with pytest.raises(NullKeyError):
        load_import_folder(spark, REACTION_GRAPH, later_folder, store.path, strict=True)
    assert_rows_equal(store.open("reaction").elements(), before.elements().collect())

    load = load_import_folder(spark, REACTION_GRAPH, later_folder, store.path)
    assert {name: n for name, n in store.count_added(load).items() if n} == {
        "metabolites": 1,
        "reaction_to_metabolite": 1,
    }
    assert load.n_rejected == 1
    assert_rows_equal(
        store.rejected_rows("reaction").select("file_name", "node_name"),
        [("metabolites", "nameless")],
    )
    assert_rows_equal(
        store.open("reaction").nodes("Metabolite", "key", "node_name"),
        [("M1", "water"), ("M2", ""), ("M3", "urea")],
    )
    assert before.table("Metabolite").count() == 2


def test_file_missing_key_column_is_rejected(spark, tmp_path, store):
    folder = write_import_files(
        tmp_path / "in", protein_to_reaction=["protein,reaction_id", "Q1,R1"]
    )
    with pytest.raises(
        MissingColumnsError,
        match="protein_to_reaction.csv lacks required columns: protein_id",
    ):
        load_import_folder(spark, REACTION_GRAPH, folder, store.path)
    assert store.graph_names() == []


def test_misspelled_class_key_is_accepted_and_files_are_sorted(spark, tmp_path, store):
    write_lines(
        tmp_path / "in/metabolite_class.csv",
        "meatbolite_class_id",
        *(str(n * 37 % 100) for n in range(100)),
    )
    load_import_folder(
        spark,
        GraphSchema("classes", (METABOLITE_CLASS,), ()),
        f"{tmp_path}/in",
        store.path,
    )
    keys_per_file = [
        pq.ParquetFile(path).read()["node_key"].to_pylist()
        for path in tmp_path.glob("store/*/nodes/**/*.parquet")
    ]
    assert sum(map(len, keys_per_file)) == 100 and all(
        keys == sorted(keys) for keys in keys_per_file
    )


def test_compaction_merges_files_and_preserves_rows(spark, store):
    nodes = [
        (1, "pathways", "W"),
        (2, "reactions", "R"),
        (2, "reactions", None),
        (3, "reactions", "S"),
    ]
    edges = [
        (2, "pathway_to_reaction", "W", "R", None),
        (3, "pathway_to_reaction", "W", "S", None),
    ]
    deliveries.merge_all_loads(store, make_reaction_import_view(spark, nodes, edges))
    before = store.open("reaction").elements("load_no", "row_id")
    store.compact("reaction")
    assert sorted(
        path.partition("/")[0] for path in store.manifest("reaction").folders
    ) == ["edges", "nodes", "rejected"]
    assert before.count() == 5
    assert_rows_equal(
        store.open("reaction").elements("load_no", "row_id"), before.collect()
    )


def test_conflicting_loads_are_rejected(store):
    first = store.begin(REACTION_GRAPH)
    second = store.begin(REACTION_GRAPH)
    store.publish(first)
    with pytest.raises(FileExistsError):
        store.publish(second)
    with pytest.raises(ValueError, match="another layout for: proteins"):
        store.begin(
            GraphSchema("reaction", (NodeSpec("proteins", "Enzyme", ("id",)),), ())
        )


def test_pending_batches_resume_after_crash(spark, store, monkeypatch):
    rows = make_reaction_import_view(
        spark,
        [
            (1, "pathways", "W"),
            (1, "reactions", "R"),
            (1, "reactions", None),
            (2, "reactions", "R"),
            (2, "reactions", "R"),
        ],
        [(load_no, "pathway_to_reaction", "W", "R", None) for load_no in (1, 2, 2)],
    )
    deliveries.apply_pending_batches(store, rows, stop_after=3)

    def simulate_crash(*_):
        raise OSError("stopped between writing and publishing")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "publish", simulate_crash)
        deliveries.apply_pending_batches(store, rows)
    assert_rows_equal(store.open("reaction").elements(), [("pathways", "W", None)])

    for _ in range(2):
        deliveries.apply_pending_batches(GraphStore(spark, store.path), rows)
    assert store.open("reaction").elements().count() == 3
    expected_journal = [
        (1, "reactions", "refused", 2, 0, 0, 0),
        (1, "pathways", "loaded", 1, 1, 0, 0),
        (1, "pathway_to_reaction", "loaded", 1, 0, 1, 0),
        (2, "reactions", "loaded", 2, 1, 0, 1),
        (2, "pathway_to_reaction", "loaded", 2, 1, 0, 1),
    ]
    assert_rows_equal(
        deliveries.read_batch_journal(store, REACTION_GRAPH), expected_journal
    )


def test_exported_subgraph_round_trips(spark, awkward_dir, tmp_path, store):
    export_pathway_subgraph(spark, awkward_dir, f"{tmp_path}/out")
    load_import_folder(spark, METABOLITE_GRAPH, f"{tmp_path}/out", store.path)
    expected = list_graph_compact(
        extract_pathway_subgraph(load_metabolite_graph(spark, awkward_dir), "disease")
    ).collect()
    assert expected
    assert_rows_equal(
        list_graph_compact(
            extract_pathway_subgraph(store.open("metabolite"), "disease")
        ),
        expected,
    )
