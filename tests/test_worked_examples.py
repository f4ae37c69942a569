"""Small test cases with hand-computed results, covering ties, nulls and boundary values for each job."""

import math

import pytest
from pyspark.sql.types import StructType

from omicweave.graph.catalog import METABOLITE_GRAPH, REACTION_GRAPH
from omicweave.graph.model import ImportView
from omicweave.plans.graphs import audit
from omicweave.plans.integration import multiomics, names
from omicweave.plans.knowledge import metabolites, pathways, studies
from omicweave.plans.metabolomics import consensus, peaks
from tests.builders import frame
from tests.comparison import assert_rows_equal

SAMPLES = ("ctrl_1", "ctrl_2", "treat_1", "treat_2", "treat_3")
PEAKS_SCHEMA = (
    "row_id BIGINT, experiment_id STRING, metabolite_name STRING, inchikey STRING, ion_mode STRING,"
    " average_rt_min DOUBLE, "
    + ", ".join(f"height_{sample} DOUBLE" for sample in SAMPLES)
)
PROTEIN_GROUPS_SCHEMA = (
    "row_id BIGINT, experiment_id STRING, protein_ids STRING, "
    + ", ".join(
        [
            *(f"lfq_intensity_{sample} DOUBLE" for sample in SAMPLES),
            *(f"peptides_{sample} INT" for sample in SAMPLES),
        ]
    )
)


def node(file_name, key, **properties):
    return {"file_name": file_name, "node_key": key, **properties}


def nodes(file_name, keys):
    return [node(file_name, key) for key in keys]


def edge(file_name, src, dst, **properties):
    return {"file_name": file_name, "src_key": src, "dst_key": dst, **properties}


def edges(file_name, pairs):
    """Build edge rows from space-separated pairs of single-character keys, e.g. ``"Ax By"``."""
    return [edge(file_name, *pair) for pair in pairs.split()]


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def graph(spark):
    def build_view(*rows, schema=METABOLITE_GRAPH):
        tables = []
        ddl_by_key_col = {
            "node_key": schema.node_layout(typed=False),
            "src_key": schema.edge_layout(typed=False),
        }
        for key_col, ddl in ddl_by_key_col.items():
            table_rows = [
                row | {"row_id": row_id}
                for row_id, row in enumerate(rows)
                if key_col in row
            ]
            tables.append(
                frame(
                    spark,
                    ddl,
                    [map(row.get, StructType.fromDDL(ddl).names) for row in table_rows],
                )
            )
        return ImportView(schema, *tables)

    return build_view


@pytest.fixture
def numbered(spark):
    return lambda schema, *rows: frame(
        spark, schema, [(row_id, *row) for row_id, row in enumerate(rows)]
    )


def test_finds_dangling_edges_and_suggests_key_repairs(graph):
    endpoint_keys = [
        ("A", "17"),
        (" a", "17.0"),
        (" a", "17.0"),
        (None, "17"),
        ("b ", "17"),
        ("B", "17.0.0"),
        ("17", "A"),
    ]
    view = graph(
        *(edge("has_class", *pair) for pair in endpoint_keys),
        *nodes("metabolites", "ABb"),
        node("metabolite_class", "17"),
    )
    expected = [
        (1, "unknown", "unknown"),
        (2, "unknown", "unknown"),
        (3, "null", "ok"),
        (4, "unknown", "ok"),
    ]
    expected += [(5, "ok", "unknown"), (6, "unknown", "unknown")]
    assert_rows_equal(
        audit.find_dangling_edges(view).select("row_id", "src_status", "dst_status"),
        expected,
    )
    assert_rows_equal(
        audit.suggest_key_repairs(view),
        [(row_id, "has_class", " a", "17.0", "A", "17") for row_id in (1, 2)],
    )


def test_property_conflicts_compare_raw_text_and_nulls(graph):
    view = graph(
        *(
            node("synonyms", "s", synonym_text=text, mw=text)
            for text in (None, "a", None, "b", "a")
        ),
        *(node("chem_props", "s", mw=text) for text in ("1", "1.0", None, "1")),
        *(node("synonyms", None, synonym_text=text) for text in "xy"),
    )
    expected = [
        ("synonyms", "s", "synonym_text", None, "a", 3),
        ("chem_props", "s", "mw", "1", None, 2),
    ]
    assert_rows_equal(audit.find_property_conflicts(view), expected)


def test_finds_edge_roles_discarded_by_deduplication(graph):
    roles = {
        "A": [None, "product", "Product", "product"],
        "B": ["substrate", None, "substrate"],
        "X": ["a", "b"],
    }
    edge_rows = [
        edge("reaction_to_metabolite", "R", key, edge_role=role)
        for key in roles
        for role in roles[key]
    ]
    view = graph(
        node("reactions", "R"),
        *nodes("metabolites", "AB"),
        *edge_rows,
        schema=REACTION_GRAPH,
    )
    assert_rows_equal(
        audit.find_discarded_edge_values(view, "CONTAINS", "edge_role"),
        [("R", "A", None, ["Product", "product"], 4)],
    )


def test_node_degrees_distinguish_same_key_in_different_files(graph):
    same_key_nodes = [
        node(file_name, "1")
        for file_name in ("metabolites", "synonyms", "ontology", "pathways")
    ]
    view = graph(
        *same_key_nodes,
        *edges("has_synonym", "11 11 12"),
        *edges("contains_metabolite", "11"),
    )
    expected = [
        ("metabolites", 1, 1, False),
        ("synonyms", 0, 1, False),
        ("ontology", 0, 0, True),
    ]
    assert_rows_equal(
        audit.node_degrees(view).drop("node_key"),
        [*expected, ("pathways", 1, 0, False)],
    )


def test_metabolite_profile_takes_all_chemical_properties_from_record_with_smallest_key(
    graph,
):
    view = graph(
        *nodes("metabolites", "AB"),
        node(
            "chem_props", "9", common_name="nine", inchi_key="K9", monoisotop_mass="9"
        ),
        node("chem_props", "10", inchi_key="K10", monoisotop_mass=" 1e1 "),
        *(
            node("synonyms", key, synonym_text=text)
            for key, text in zip("wxyz", ["b", "B", "b", None])
        ),
        *(edge("has_properties", "A", key) for key in ("9", "10")),
        *(
            node("pathways", "P"),
            *edges("has_synonym", "Aw Ax Ay Az"),
            *edges("contains_metabolite", "PA PA"),
        ),
    )
    expected = [
        ("A", None, "K10", 10.0, ["B", "b"], [], 1, 0, 0),
        ("B", None, None, None, [], [], 0, 0, 0),
    ]
    assert_rows_equal(metabolites.metabolite_profiles(view), expected)


@pytest.fixture
def named_graph(graph):
    synonyms = {
        "s": "Urea",
        "t": " UREA ",
        "u": "urea",
        "v": "Serine",
        "w": "serine",
        "x": " ",
        "y": None,
        "z": "abcdef",
    }
    return graph(
        *nodes("metabolites", "ABC"),
        *(node("synonyms", key, synonym_text=text) for key, text in synonyms.items()),
        *edges("has_synonym", "As At Bs Av Aw Ax Bx Ay By"),
        node("chem_props", "p", common_name="urea", mol_formula="CH4N2O"),
        node("chem_props", "q", mol_formula=""),
        *edges("has_properties", "Cp Aq"),
    )


def test_ambiguous_synonyms_count_only_linked_spellings(named_graph):
    assert_rows_equal(
        metabolites.ambiguous_synonyms(named_graph), [("urea", 2, ["A", "B"], 2)]
    )


def test_resolves_normalized_names_and_suggests_spelling_corrections(
    named_graph, numbered
):
    spellings = [
        "urea",
        "Urea ",
        "SERINE",
        "abcdef",
        "abcd",
        "abc",
        "ureas",
        "w/o MS2:urea",
        " ",
    ]
    alignments_df = numbered(
        PEAKS_SCHEMA, *(("E", name, "K") for name in spellings), ("E", "urea", "null")
    )
    unresolved = [
        (name, 1, [], "unknown") for name in ("abcdef", "abcd", "abc", "ureas")
    ]
    expected = [
        ("urea", 2, ["A", "B"], "ambiguous"),
        ("serine", 1, ["A"], "unique"),
        *unresolved,
    ]
    assert_rows_equal(names.resolve_by_synonym(alignments_df, named_graph), expected)
    assert_rows_equal(
        names.suggest_spellings(alignments_df, named_graph),
        [("abcd", "abcdef", 2), ("ureas", "urea", 1)],
    )


def test_link_graphs_joins_on_any_name_and_never_matches_empty_formulas(
    graph, named_graph
):
    records = [
        ("1", "UREA", "CH4N2O"),
        ("2", "serine", ""),
        ("3", " ", None),
        ("4", None, "CH4N2O"),
    ]
    reactants = (
        node("metabolites", key, node_name=name, chemical_formula=formula)
        for key, name, formula in records
    )
    expected = [
        ("1", "A", False, 3),
        ("1", "B", False, 3),
        ("1", "C", True, 3),
        ("2", "A", False, 1),
    ]
    assert_rows_equal(
        names.link_graphs(graph(*reactants, schema=REACTION_GRAPH), named_graph),
        expected,
    )


def test_stereoisomer_groups_require_two_valid_linked_inchikeys(graph):
    isomer_a, isomer_b, singleton = (
        f"{skeleton * 14}-{stereo * 10}-N" for skeleton, stereo in ("AB", "AC", "DB")
    )
    inchikeys = {
        "p": isomer_b,
        "q": isomer_a,
        "r": singleton,
        "s": singleton,
        "t": f"{singleton}\n",
        "u": singleton.replace("B", "C"),
    }
    records = (
        node("chem_props", key, inchi_key=inchikey)
        for key, inchikey in inchikeys.items()
    )
    view = graph(
        *nodes("metabolites", "AB"),
        *records,
        *edges("has_properties", "Bp Bq Aq Ar Bs At"),
    )
    assert_rows_equal(
        metabolites.stereoisomer_groups(view),
        [("A" * 14, [isomer_a, isomer_b], ["A", "B"])],
    )


def test_validates_reported_masses_against_formulas(graph):
    records = {
        "a": ("CC", "24.009"),
        "b": ("C2", "24.011"),
        "c": ("C2", "24,0"),
        "d": ("NaCl", None),
        "e": (None, "1"),
    }
    view = graph(
        *(
            node("chem_props", key, mol_formula=formula, monoisotop_mass=mass)
            for key, (formula, mass) in records.items()
        )
    )
    expected = [
        ("a", 24.009, 24.0, "ok"),
        ("b", 24.011, 24.0, "mismatch"),
        ("c", None, 24.0, "no_mass"),
    ]
    expected += [("d", None, None, "no_formula"), ("e", 1.0, None, "no_formula")]
    assert_rows_equal(metabolites.formula_mass_check(view), expected)


@pytest.fixture
def pathway_graph(graph):
    sources = {"A": "kegg", "B": "hmdb", "C": None}
    return graph(
        *(
            *nodes("metabolites", "ABCD"),
            *nodes("pathways", "QRS"),
            node("pathways", "P", pathway_name="main"),
        ),
        *(
            edge("contains_metabolite", "P", key, edge_source=source)
            for key, source in sources.items()
        ),
        *edges("contains_metabolite", "PA QB QC QD RD"),
        *(
            node("ontology", key, met_count=count)
            for key, count in zip("wxyz", ["2.0", "2", "-1", "NaN"])
        ),
        *edges("has_ontology", "Aw Bw Bw Dx"),
        *(
            node("metabolite_class", key, class_level_name="super_class")
            for key in "kl"
        ),
        *(
            node("metabolite_class", "m", class_level_name="class"),
            *edges("has_class", "Ak Al Am Bk"),
        ),
        *(node("features", "f", feature_name="peak"), *edges("matches_to", "fA fB fC")),
    )


def test_validates_reported_ontology_counts(pathway_graph):
    expected = [("w", 2.0, 2, "equal"), ("x", 2.0, 1, "too_high")]
    expected += [("y", -1.0, 0, "too_low"), ("z", None, 0, "unstated")]
    assert_rows_equal(
        metabolites.ontology_count_check(pathway_graph).drop("common_name"), expected
    )


def test_feature_pathways(pathway_graph):
    expected = [
        ("f", "P", "peak", "main", 3, ["hmdb", "kegg"]),
        ("f", "Q", "peak", None, 2, []),
    ]
    assert_rows_equal(pathways.feature_pathways(pathway_graph), expected)


def test_class_share_and_lift_denominators_include_unclassified_members(pathway_graph):
    expected_shares = [
        ("P", "k", None, 2, 2 / 3),
        ("P", "l", None, 1, 1 / 3),
        ("Q", "k", None, 1, 1 / 3),
    ]
    assert_rows_equal(pathways.class_composition(pathway_graph), expected_shares)
    expected_lifts = [
        ("P", "w", 2, 4 / 3),
        ("Q", "w", 1, 2 / 3),
        ("Q", "x", 1, 4 / 3),
        ("R", "x", 1, 4.0),
    ]
    assert_rows_equal(
        pathways.ontology_profile(pathway_graph).drop("ontology_type"), expected_lifts
    )


def test_redundant_pathways_jaccard_threshold_is_inclusive(pathway_graph):
    assert_rows_equal(
        pathways.find_redundant_pathways(pathway_graph), [("P", "Q", 2, 4, 0.5)]
    )


def test_experiment_design(graph):
    replicates = {"a": "1", "b": "1.0", "c": "1", "d": None}
    part_of_edges = edges("part_of", "aE bE cE dE eE aF aF")
    samples = (
        node("samples", key, sample_condition="wt", replicate=text)
        for key, text in replicates.items()
    )
    view = graph(
        *samples, node("samples", "e"), *nodes("experiments", "EFG"), *part_of_edges
    )
    expected = [
        ("E", "wt", 4, 2),
        ("E", None, 1, 0),
        ("F", "wt", 1, 1),
        ("G", None, 0, 0),
    ]
    assert_rows_equal(
        studies.experiment_design(view).drop("mass_spec", "ion_mode"), expected
    )


@pytest.fixture
def reactions(graph):
    return graph(
        *(*nodes("proteins", "XYZ"), *nodes("reactions", "12"), node("pathways", "P")),
        *(
            node("metabolites", key, node_name=name)
            for key, name in zip("abc", ["Urea", "flat", "sparse"])
        ),
        *(
            *edges("protein_to_reaction", "X1 Y1 Y2"),
            *edges("pathway_to_reaction", "P1 P2"),
        ),
        *edges("reaction_to_metabolite", "1a 1b 1c"),
        schema=REACTION_GRAPH,
    )


def test_pathway_abundance_counts_protein_group_once_per_pathway(reactions, numbered):
    duplicate_row = ("E", "X;Y;X", 2.0, 0.0, math.nan, -1.0)
    groups_df = numbered(
        PROTEIN_GROUPS_SCHEMA,
        duplicate_row,
        duplicate_row,
        ("E", "Y", None, 5.0),
        ("E", " X;Z", 9.0),
    )
    expected = [("E", "ctrl_1", "P", 2, 4.0), ("E", "ctrl_2", "P", 1, 5.0)]
    assert_rows_equal(multiomics.pathway_abundance(groups_df, reactions), expected)


def test_reaction_evidence_requires_enzyme_and_metabolite_in_same_experiment(
    reactions, numbered
):
    groups_df = numbered(PROTEIN_GROUPS_SCHEMA, ("E", "Y;X"), ("E", "X"), ("F", "X"))
    alignments_df = numbered(
        PEAKS_SCHEMA,
        ("E", " UREA", "K"),
        ("E", "urea", "K"),
        ("F", "urea", None),
        ("G", "urea", "K"),
    )
    assert_rows_equal(
        multiomics.reaction_evidence(groups_df, alignments_df, reactions),
        [("E", "1", ["X", "Y"], ["a"])],
    )


def test_correlation_uses_first_row_per_key_and_requires_four_measured_samples(
    reactions, numbered
):
    groups_df = numbered(
        PROTEIN_GROUPS_SCHEMA,
        ("E", "X", 1.0, 2.0, 4.0, 8.0, 0.0),
        ("E", "X", 8.0, 4.0, 2.0, 1.0, 1.0),
    )
    peak_rows = [
        ("urea", [27, 9, 3, 1, 5]),
        ("urea", [1, 2, 4, 8, 5]),
        ("flat", [7] * 5),
        ("sparse", [1, 2, 0, 8, 5]),
    ]
    alignments_df = numbered(
        PEAKS_SCHEMA,
        *(("E", name, "K", None, None, *heights) for name, heights in peak_rows),
    )
    result_df = multiomics.enzyme_metabolite_correlation(
        groups_df, alignments_df, reactions
    )
    assert_rows_equal(result_df, [("E", "X", "a", 4, -1.0), ("E", "X", "b", 4, None)])


def test_feature_matching_applies_mz_and_rt_tolerances_and_breaks_ties_by_smallest_key(
    spark, numbered
):
    feature_rows = [
        ("b", "100000", "0"),
        ("a", "1e5", "0"),
        ("c", "100001.5", "0"),
        ("d", "100000", None),
        ("e", "0", "0"),
    ]
    features_df = frame(
        spark,
        "feature_id STRING, precursor_mz STRING, retention_time STRING",
        feature_rows,
    )
    peak_rows = [
        (99_999.0, 0.2),
        (99_998.9, 0.0),
        (100_000.0, 0.21),
        (100_001.0, -0.1),
        (math.nan, 0.0),
        (0.0, 0.0),
    ]
    alignments_df = numbered(
        "row_id BIGINT, average_mz DOUBLE, average_rt_min DOUBLE", *peak_rows
    )
    result_df = peaks.match_to_features(alignments_df, features_df)
    assert_rows_equal(
        result_df,
        [(0, 2, "a", 100_000.0, -10.0), (3, 3, "c", 100_001.5, -0.5e6 / 100_001.5)],
    )


def test_ion_mode_agreement(spark, numbered):
    peak_rows = [
        ("K", "Positive", 1.0),
        ("K", "Positive", 4.0),
        ("K", "Negative", 3.5),
        ("K", "Negative", math.nan),
    ]
    peak_rows += [
        ("L", "Positive", None),
        ("L", "Negative", 1.0),
        ("M", "Negative", 1.0),
        ("M", "positive", 1.0),
    ]
    alignments_df = numbered(PEAKS_SCHEMA, *(("E", "name", *row) for row in peak_rows))
    expected = [
        ("K", 2, 2, "both", 0.5, True),
        ("L", 1, 1, "both", None, False),
        ("M", 0, 1, "negative", None, False),
    ]
    result_df = peaks.compute_ion_mode_agreement(
        alignments_df, frame(spark, "inchikey STRING", ["K", "K", "l"])
    )
    assert_rows_equal(result_df.drop("experiment_id"), expected)


def test_fold_changes_use_most_intense_peak_and_break_ties_by_row_id(numbered):
    peak_rows = [
        ("K", "Positive", [7, 7, 7, 7, 7]),
        ("K", "Negative", [2, 0, 8, 4, None]),
        ("K", "Positive", [8] * 5),
    ]
    peak_rows += [
        ("L", "Positive", [0, -1, 3, math.inf, math.nan]),
        ("M", "Positive", [0] * 5),
    ]
    alignments_df = numbered(
        PEAKS_SCHEMA,
        *(("E", "name", key, mode, None, *heights) for key, mode, heights in peak_rows),
    )
    expected = [
        ("E", "K", 1, "Negative", 2.0, 6.0, 3.0),
        ("E", "L", 3, "Positive", None, 3.0, None),
    ]
    assert_rows_equal(peaks.compute_fold_changes(alignments_df), expected)


def test_consensus_features_cluster_peaks_transitively_within_ion_mode(numbered):
    schema = "row_id BIGINT, experiment_id STRING, ion_mode STRING, average_mz DOUBLE, average_rt_min DOUBLE"
    linked_peaks = [
        ("E", "Positive", 100_000 + n, n / 8, "name", key)
        for n, key in enumerate(["L", "K", "null"])
    ]
    isolated_peaks = [
        ("F", "Negative", 100_000, 0.0),
        ("F", "Positive", 100_003.1, 0.25),
        ("F", "Positive", 99_999.5, -0.21),
    ]
    rows = [
        *linked_peaks,
        ("F", "Positive", 100_000, 0.2, "w/o MS2:name", "L"),
        *isolated_peaks,
        ("F", "Positive", 100_000, None),
    ]
    result_df = consensus.build_consensus_features(
        numbered(f"{schema}, metabolite_name STRING, inchikey STRING", *rows)
    )
    assert_rows_equal(
        result_df,
        [
            *((n, 0, 4, 2, "K") for n in range(4)),
            *((n, n, 1, 1, None) for n in (4, 5, 6)),
        ],
    )
