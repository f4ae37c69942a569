"""Test pathway responses and annotation propagation against reference implementations, and feature export on fixed cases."""

import math
import re
import statistics
from collections import Counter, defaultdict

import pytest

from omicweave.functions.chemistry import MONOISOTOPIC_MASSES
from omicweave.functions.text import MISSING_TOKENS
from omicweave.graph.catalog import METABOLITE_GRAPH, REACTION_GRAPH
from omicweave.graph.model import ImportView
from omicweave.graph.search import build_value_index
from omicweave.plans.inputs import load_reaction_graph
from omicweave.plans.integration import features, queries, spreading
from omicweave.plans.reactions.tables import (
    get_catalysts,
    get_participants,
    get_pathway_reactions,
)
from omicweave.sources.tables import TABLE_SCHEMAS, read_table
from tests import brute_force
from tests.awkward_tables import SAMPLES
from tests.builders import frame
from tests.comparison import assert_rows_equal
from tests.work import collect_stage_metrics


def get_confident_name(peak) -> str | None:
    if (
        not {peak.inchikey, peak.metabolite_name} & {None, *MISSING_TOKENS}
        and "w/o MS2" not in peak.metabolite_name
    ):
        return peak.metabolite_name.strip(" ").lower()


def group_metabolites_by_name(graph) -> dict[str, list[str]]:
    keys_by_name = defaultdict(list)
    for key, name in (
        graph.nodes("Metabolite", "key", "node_name")
        .filter("trim(node_name) != ''")
        .collect()
    ):
        keys_by_name[name.strip(" ").lower()].append(key)
    return keys_by_name


def compute_mean_difference(row, prefix: str) -> float | None:
    values = (
        [row[prefix + sample] for sample in arm] for arm in (SAMPLES[:4], SAMPLES[4:])
    )
    ctrl, treat = (
        [math.log2(value) for value in arm if brute_force.is_measured(value)]
        for arm in values
    )
    return (
        statistics.fmean(treat) - statistics.fmean(ctrl)
        if min(len(ctrl), len(treat)) >= 2
        else None
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_pathway_responses_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    graph = load_reaction_graph(spark, data_dir)
    keys_by_name = group_metabolites_by_name(graph)
    proteins = {key for (key,) in graph.nodes("Protein", "key").collect()}
    changes = defaultdict(lambda: ({}, {}))
    for row in (
        read_table(spark, data_dir, "protein_groups")
        .orderBy("row_id", ascending=False)
        .collect()
    ):
        if (
            row.protein_ids not in (None, *MISSING_TOKENS)
            and (change := compute_mean_difference(row, "lfq_intensity_")) is not None
        ):
            changes[row.experiment_id][0].update(
                dict.fromkeys(proteins & set(row.protein_ids.split(";")), change)
            )
    for row in (
        read_table(spark, data_dir, "alignments")
        .orderBy("row_id", ascending=False)
        .collect()
    ):
        if (change := compute_mean_difference(row, "height_")) is not None:
            changes[row.experiment_id][1].update(
                dict.fromkeys(keys_by_name[get_confident_name(row)], change)
            )
    members = defaultdict(lambda: (set(), set()))
    for layer_index, edges in enumerate(
        [get_catalysts(graph), get_participants(graph)]
    ):
        for _, pathway, member in (
            get_pathway_reactions(graph).join(edges, "reaction_id").collect()
        ):
            members[pathway][layer_index].add(member)

    expected = []
    for experiment, omics_layers in changes.items():
        moments = [
            (
                (statistics.fmean(v), statistics.pstdev(v))
                if (v := layer.values())
                else (0, 0)
            )
            for layer in omics_layers
        ]
        rows = []
        for pathway, member_keys in members.items():
            scores = []
            for layer, keys, (mean, stddev) in zip(omics_layers, member_keys, moments):
                residuals = [layer[key] - mean for key in keys & layer.keys()]
                z = (
                    sum(residuals) / stddev / math.sqrt(len(residuals))
                    if residuals and stddev >= 1e-9
                    else None
                )
                scores += [len(residuals), z and z * (abs(z) >= 1e-9)]
            squares = [z * z for z in scores[1::2] if z is not None]
            p_value = (
                math.exp(-sum(squares) / 2)
                if len(squares) == 2
                else math.erfc(math.sqrt(sum(squares) / 2))
            )
            rows += [(experiment, pathway, *scores, max(p_value, 1e-290))] * any(
                scores[::2]
            )
        expected += [
            (*row, q)
            for row, q in zip(rows, brute_force.q_values([row[-1] for row in rows]))
        ]
    assert expected
    assert_rows_equal(queries.joint_pathway_response(spark, data_dir), expected, 1e-7)


def test_annotation_propagation_matches_reference_bfs(spark, sample_dir):
    graph = load_reaction_graph(spark, sample_dir)
    masses = {}
    neighbours = defaultdict(set)
    for key, formula in graph.nodes("Metabolite", "key", "chemical_formula").collect():
        if re.fullmatch("([CHNOPS][0-9]{0,4})+", formula or ""):
            masses[key] = sum(
                MONOISOTOPIC_MASSES[element] * int(n or 1)
                for element, n in re.findall("(.)([0-9]*)", formula)
            )
    sides = (
        get_participants(graph, "edge_role").filter(f"edge_role = '{role}'")
        for role in ("substrate", "product")
    )
    for _, substrate, _, product, _ in (
        next(sides).join(next(sides), "reaction_id").collect()
    ):
        neighbours[substrate].add(product)
        neighbours[product].add(substrate)
    keys_by_name = group_metabolites_by_name(graph)
    seeds = defaultdict(dict)
    mass_matches = defaultdict(list)
    for peak in read_table(spark, sample_dir, "alignments").collect():
        shift = {"Positive": 1.007276, "Negative": -1.007276}.get(peak.ion_mode)
        if (name := get_confident_name(peak)) is not None:
            seeds[peak.experiment_id].update(
                dict.fromkeys(keys_by_name[name], (0, None))
            )
        elif shift and peak.average_mz is not None:
            for key in (
                key
                for key, m in masses.items()
                if abs(peak.average_mz - m - shift) <= 1e-5 * (m + shift)
            ):
                mass_matches[peak.experiment_id, key].append(peak.row_id)

    expected = []
    for name, visited in seeds.items():
        frontier = sorted(visited)
        while frontier:
            edges = (
                (parent, key)
                for parent in reversed(frontier)
                for key in neighbours[parent] - visited.keys()
            )
            reached = {
                key: (visited[parent][0] + 1, parent)
                for parent, key in edges
                if mass_matches[name, key]
            }
            visited, frontier = visited | reached, sorted(reached)
        expected += [
            (row_id, name, key, *provenance)
            for key, provenance in visited.items()
            for row_id in mass_matches[name, key]
        ]
    n_candidates = Counter(row[0] for row in expected)
    assert max(row[3] for row in expected) > 1
    result = queries.annotate_peaks_by_network(spark, sample_dir)
    assert_rows_equal(result, [(*row, n_candidates[row[0]]) for row in expected])


def test_annotation_propagation_stops_at_metabolite_without_matching_peak(spark):
    nodes = [
        ("metabolites", f"M{n}", 1, n, f"name {n}", f"C{10 * n}") for n in range(1, 5)
    ]
    nodes += [("reactions", f"R{n}", 1, 10 + n) for n in range(1, 4)]
    endpoints = [
        (n, n + offset, role)
        for n in range(1, 4)
        for offset, role in enumerate(["product", "substrate"])
    ]
    edges = [
        ("reaction_to_metabolite", f"R{n}", f"M{m}", 1, 0, role)
        for n, m, role in endpoints
    ]
    schemas = REACTION_GRAPH.node_layout(typed=False), REACTION_GRAPH.edge_layout(
        typed=False
    )
    graph = ImportView(
        REACTION_GRAPH,
        *(frame(spark, *table) for table in zip(schemas, (nodes, edges))),
    )
    peaks = [
        (0, "E", "Positive", 1.0, " NAME 1", "K"),
        (1, "E", "Negative", 238.995),
        (2, "E", "Positive", 361.011),
    ]
    peaks += [
        (3, "E", "Positive", 481.007),
        (4, "E", "Positive", math.nan),
        (5, "other", "Positive", 241.007),
    ]
    schema = "row_id BIGINT, experiment_id STRING, ion_mode STRING, average_mz DOUBLE, metabolite_name STRING"
    alignments = frame(spark, f"{schema}, inchikey STRING", peaks)
    assert_rows_equal(
        spreading.annotate_by_network(alignments, graph), [(1, "E", "M2", 1, "M1", 1)]
    )


@pytest.mark.parametrize(
    "n_reactions", [1_000, 1], ids=["common_metabolite", "large_reaction"]
)
def test_hub_neighbours_are_not_expanded_per_experiment(spark, configure, n_reactions):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    products = range(1, 1_001)
    experiments = range(1, 301)
    nodes = [("metabolites", "W", 1, 0, "water", "H2O")]
    nodes += [("metabolites", f"M{n}", 1, n, "", f"C{n}") for n in products]
    nodes += [("reactions", f"R{n}", 1, 2_000 + n) for n in range(n_reactions)]
    edges = [
        ("reaction_to_metabolite", f"R{n % n_reactions}", f"M{n}", 1, n, "product")
        for n in products
    ]
    edges += [
        ("reaction_to_metabolite", f"R{n}", "W", 1, 2_000 + n, "substrate")
        for n in range(n_reactions)
    ]
    schemas = REACTION_GRAPH.node_layout(typed=False), REACTION_GRAPH.edge_layout(
        typed=False
    )
    graph = ImportView(
        REACTION_GRAPH,
        *(frame(spark, *table) for table in zip(schemas, (nodes, edges))),
    )
    peaks = [(-n, f"E{n}", "Positive", 19.0, "water", "K") for n in experiments]
    peaks += [
        (n, f"E{n}", "Negative", (12 * n - 1.007276) * (1 + 9.99e-6 * (-1) ** n))
        for n in experiments
    ]
    schema = "row_id BIGINT, experiment_id STRING, ion_mode STRING, average_mz DOUBLE, metabolite_name STRING"
    with collect_stage_metrics(spark) as metrics:
        actual = spreading.annotate_by_network(
            frame(spark, f"{schema}, inchikey STRING", peaks), graph
        ).collect()
    assert_rows_equal(actual, [(n, f"E{n}", f"M{n}", 1, "W", 1) for n in experiments])
    assert (
        metrics.rows_shuffled + metrics.rows_written
        < len(experiments) * len(products) / 4
    )


def test_feature_export_reports_issues_and_is_idempotent(spark, tmp_path):
    nodes = [("metabolites", "M", 0, None), ("chem_props", "C", 1, "KEY")]
    graph = ImportView(
        METABOLITE_GRAPH,
        frame(
            spark,
            "file_name STRING, node_key STRING, row_id BIGINT, inchi_key STRING",
            nodes,
        ),
        frame(
            spark, METABOLITE_GRAPH.edge_layout(), [("has_properties", "M", "C", 1, 0)]
        ),
    )
    rows = [
        (0, "pos", 7, "KEY", 'a,\n"b"', "H2O", 19.5, math.nan),
        (1, "pos", 7, "LATER", "ignored"),
    ]
    rows += [(2, "neg", 7, "Internal Standard", ""), (3, "neg", None, "KEY")]
    expected = [("pos:7", "M", 'a,\n"b"', "H2O", 19.5, "KEY", None)]
    expected.append(("neg:7", None, "", None, None, "Internal Standard", None))
    entries = frame(spark, TABLE_SCHEMAS["library_compounds"], rows)
    for _ in range(2):
        issues = features.export_features(entries, graph, str(tmp_path))
        assert_rows_equal(
            issues,
            [(2, "neg:7", "Internal Standard", "no_match"), (3, None, "KEY", "no_id")],
        )
        assert_rows_equal(features.read_features(spark, str(tmp_path)), expected)


def test_value_index_uses_first_row_per_node_and_search_field_names(spark):
    rows = [
        ("proteins", "P2", 0, "kinase", "abcD"),
        ("proteins", "P1", 1, None, "abcD"),
        ("proteins", "P1", 2, "late"),
    ]
    schema = "file_name STRING, node_key STRING, row_id BIGINT, node_name STRING, gene_name STRING"
    nodes = frame(
        spark, schema, [*rows, ("reactions", "P1", 3, "", "no gene of a reaction")]
    )
    expected = [
        *(("Protein", "proteinID", key, [key], 1) for key in ("P1", "P2")),
        ("Protein", "product", "kinase", ["P2"], 1),
        ("Protein", "gene", "abcD", ["P1", "P2"], 2),
        ("Reaction", "reactionID", "P1", ["P1"], 1),
        ("Reaction", "name", "", ["P1"], 1),
    ]
    assert_rows_equal(
        build_value_index(ImportView(REACTION_GRAPH, nodes, None)).drop("graph_name"),
        expected,
    )
