"""Evaluate models on held-out rows of realistic tables and check that they return valid results on edge cases."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from omicweave.operators.classification import fit_classifier
from omicweave.plans.inputs import load_metabolite_graph, load_reaction_graph
from omicweave.plans.knowledge import queries as knowledge
from omicweave.plans.metabolomics import queries as metabolomics
from omicweave.plans.metabolomics.retention import predict_retention_time
from omicweave.plans.proteomics import imputation, profiles
from omicweave.plans.proteomics import queries as proteomics
from omicweave.plans.reactions import queries as reactions
from omicweave.plans.reactions.tables import (
    get_catalysts,
    get_participants,
    get_pathway_reactions,
)
from omicweave.sources.tables import read_table
from tests import brute_force
from tests.awkward_tables import SAMPLES
from tests.builders import frame
from tests.comparison import assert_rows_equal


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def rmse(pairs):
    return math.sqrt(np.mean([(a - b) ** 2 for a, b in pairs]))


def get_log_intensities(spark, data_dir):
    """Map each row ID to its experiment and log2 intensities, using NaN for missing or invalid values."""
    columns = [f"lfq_intensity_{sample}" for sample in SAMPLES]
    rows = (
        read_table(spark, data_dir, "protein_groups")
        .select("row_id", "experiment_id", *columns)
        .collect()
    )
    return {
        row_id: (
            experiment,
            np.log2(
                [
                    value if brute_force.is_measured(value) else np.nan
                    for value in values
                ]
            ),
        )
        for row_id, experiment, *values in rows
    }


def test_retention_time_prediction(spark, data_dir, sample_dir):
    rows = metabolomics.predict_retention_time(spark, data_dir).collect()
    assert {row.split for row in rows} == {"train", "test", "unlabelled"}
    assert all(math.isfinite(row.predicted_rt) for row in rows)
    if data_dir == sample_dir:
        train_mean = np.mean(
            [row.retention_time for row in rows if row.split == "train"]
        )
        held_out = [
            (row.retention_time, row.predicted_rt)
            for row in rows
            if row.split == "test"
        ]
        assert rmse(held_out) <= 0.3 * rmse(
            (actual, train_mean) for actual, _ in held_out
        )


@pytest.mark.parametrize("n_train, predicted", [(0, None), (1, 4.0)])
def test_retention_time_model_fits_only_training_rows(spark, n_train, predicted):
    test_key, train_key = (f"{letter * 14}-{'X' * 10}-N" for letter in "EF")
    rows = [(0, test_key, "CH4", 99.0), (1, train_key, "H2O", -1.0)] + [
        (2, train_key, "C2H6", 4.0)
    ] * n_train
    entries = frame(
        spark,
        "row_id BIGINT, inchikey STRING, formula STRING, retention_time DOUBLE",
        rows,
    )
    assert {row.predicted_rt for row in predict_retention_time(entries).collect()} == {
        predicted
    }


def test_metabolite_class_prediction(spark, data_dir, sample_dir):
    rows = knowledge.predict_metabolite_class(spark, data_dir).collect()
    assert {row.predicted_class_id for row in rows} <= (
        {row.known_class_id for row in rows if row.split == "train"} or {None}
    )
    assert len({(row.formula, row.predicted_class_id) for row in rows}) == len(
        {row.formula for row in rows}
    )
    if data_dir == sample_dir:
        held_out = [row for row in rows if row.split == "test"]
        assert len(held_out) >= 100 and all(
            row.metabolite_id[-1] in "05" for row in held_out
        )
        assert (
            np.mean([row.predicted_class_id == row.known_class_id for row in held_out])
            >= 0.8
        )


@pytest.mark.parametrize("labels", ["", "a", "ab", "abc"])
def test_classifier_supports_any_number_of_classes(spark, labels):
    rows = [
        (label, [float(label == other) for other in "abc"] + [1.0], 5)
        for label in "abc"
    ]
    points = frame(spark, "label STRING, features ARRAY<DOUBLE>, weight INT", rows)
    predicted = dict(
        points.select(
            "label", fit_classifier(points.filter(col("label").isin(*labels)))
        ).collect()
    )
    assert all(predicted[label] == label for label in labels)
    assert set(predicted.values()) == (set(labels) or {None})


def test_imputation(spark, data_dir, sample_dir):
    log_values = {
        row_id: values
        for row_id, (_, values) in get_log_intensities(spark, data_dir).items()
        if np.isfinite(values).sum() >= 4
    }
    rows = proteomics.impute_intensities(spark, data_dir).collect()
    expected = [
        (row_id, sample, not math.isnan(value), None if math.isnan(value) else value)
        for row_id, values in log_values.items()
        for sample, value in zip(SAMPLES, values.tolist())
        if math.isnan(value) or (sample == "treat_2" and row_id % 5 == 0)
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(math.isfinite(row.log2_estimate) for row in rows)
    if data_dir == sample_dir:
        held_out = [row for row in rows if row.is_hidden]
        row_mean_baseline = [
            (
                row.log2_actual,
                np.nanmean(np.delete(log_values[row.row_id], SAMPLES.index("treat_2"))),
            )
            for row in held_out
        ]
        assert rmse(
            (row.log2_actual, row.log2_estimate) for row in held_out
        ) <= 0.7 * rmse(row_mean_baseline)


def test_held_out_values_do_not_leak_into_imputation(spark, awkward_dir):
    groups = read_table(spark, awkward_dir, "protein_groups")
    holdout = imputation.Holdout("ctrl_3", expr("row_id > 0"))
    perturbed = groups.withColumn(
        "lfq_intensity_ctrl_3", expr("lfq_intensity_ctrl_3 * IF(row_id > 0, 1000, 1)")
    )
    before, after = (
        imputation.impute_intensities(df, holdout).drop("log2_actual")
        for df in (groups, perturbed)
    )
    assert_rows_equal(after, before.collect())


def test_profile_clustering(spark, data_dir, sample_dir):
    log_values = {
        row_id: values
        for row_id, (_, values) in get_log_intensities(spark, data_dir).items()
        if np.isfinite(values).all()
    }
    rows = proteomics.cluster_protein_profiles(spark, data_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(log_values)
    points = np.array(
        [log_values[row.row_id] - log_values[row.row_id].mean() for row in rows]
    )
    cluster_ids, labels = np.unique(
        [row.cluster_no for row in rows], return_inverse=True
    )
    distances = np.array(
        [
            ((points - points[labels == i].mean(axis=0)) ** 2).sum(axis=1)
            for i in range(len(cluster_ids))
        ]
    ).T
    assert set(cluster_ids) <= set(range(6))
    assert [row.squared_distance for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), labels]
    )
    if data_dir == sample_dir:
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
        assert (
            sum(row.squared_distance for row in rows)
            <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
        )


def test_identical_profiles_form_one_cluster_and_have_no_principal_components(spark):
    schema = "row_id BIGINT, experiment_id STRING, lfq_intensity_a DOUBLE, lfq_intensity_b DOUBLE"
    groups = frame(
        spark,
        f"{schema}, peptides_a INT, peptides_b INT",
        [(n, "E", 2.0, 8.0) for n in range(5)],
    )
    assert {row[2:] for row in profiles.cluster_profiles(groups).collect()} == {
        (0, 0.0)
    }
    assert profiles.compute_sample_pca(groups).count() == 0


def test_sample_pca_returns_leading_eigenvectors(spark, data_dir):
    centred = defaultdict(list)
    for experiment, values in get_log_intensities(spark, data_dir).values():
        if np.isfinite(values).all():
            centred[experiment].append(values - values.mean())
    actual = defaultdict(list)
    for row in sorted(proteomics.sample_components(spark, data_dir).collect()):
        actual[row.experiment_id, row.component].append(row)
    assert set(actual) == {
        (experiment, n)
        for experiment, rows in centred.items()
        if len(rows) >= 4
        for n in (1, 2)
    }
    for (experiment, component), rows in actual.items():
        covariance = np.cov(np.array(centred[experiment]).T)
        vector = np.array([row.loading for row in rows])
        variances = np.linalg.svd(covariance, compute_uv=False)
        assert rows[0].n_groups == len(centred[experiment])
        assert rows[0].cumulative_share == pytest.approx(
            variances[:component].sum() / variances.sum()
        )
        assert vector @ vector == pytest.approx(1)
        assert covariance @ vector == pytest.approx(
            variances[component - 1] * vector, abs=1e-9
        )


def test_enzyme_predictions_match_brute_force_top_k(spark, data_dir, sample_dir):
    graph = load_reaction_graph(spark, data_dir)
    reactions_by_node = defaultdict(set)
    train_enzymes = defaultdict(set)
    for pathway, reaction in get_pathway_reactions(graph).collect():
        reactions_by_node["pathway", pathway].add(reaction)
    for reaction, metabolite in get_participants(graph).collect():
        reactions_by_node["metabolite", metabolite].add(reaction)
    catalyst_edges = get_catalysts(graph, "row_id").collect()
    held_out = {
        (reaction, protein)
        for protein, reaction, row_id in catalyst_edges
        if row_id % 10 == 0
    }
    for protein, reaction, _ in (edge for edge in catalyst_edges if edge.row_id % 10):
        train_enzymes[reaction].add(protein)

    scores = defaultdict(Counter)
    for members in reactions_by_node.values():
        counts = Counter(
            protein for reaction in members for protein in train_enzymes[reaction]
        )
        for reaction in members:
            scores[reaction] |= {
                p: n / (len(members) + 2)
                for p, n in counts.items()
                if p not in train_enzymes[reaction]
            }
    expected = [
        (
            reaction,
            rank,
            protein,
            protein_scores[protein],
            (reaction, protein) in held_out,
        )
        for reaction, protein_scores in scores.items()
        for rank, protein in enumerate(
            sorted(protein_scores, key=lambda p: (-protein_scores[p], p))[:10], 1
        )
    ]
    assert_rows_equal(reactions.predict_missing_enzymes(spark, data_dir), expected)
    if data_dir == sample_dir:
        assert sum(row[-1] for row in expected) >= 0.5 * len(held_out)


def test_network_modules(spark, data_dir, sample_dir):
    participants = get_participants(
        load_reaction_graph(spark, data_dir), "edge_role"
    ).collect()
    degrees = Counter(row.metabolite_id for row in participants)
    currency_ids = sorted(degrees, key=lambda key: (-degrees[key], key))[:6]
    substrates, products = (
        [
            row
            for row in participants
            if row.edge_role == role and row.metabolite_id not in currency_ids
        ]
        for role in ("substrate", "product")
    )
    pairs = {
        frozenset((a.metabolite_id, b.metabolite_id))
        for a in substrates
        for b in products
        if a.reaction_id == b.reaction_id
    }
    rows = reactions.network_modules(spark, data_dir).collect()
    module_by_id = {row.metabolite_id: row.module_id for row in rows}
    assert_rows_equal(
        [row[:2] for row in rows],
        Counter(key for pair in pairs for key in pair).items(),
    )
    assert all(
        module_by_id[min(members)] == min(members)
        for members in brute_force.partition(module_by_id.items())
    )
    assert brute_force.modularity(pairs, module_by_id) >= (
        0.6 if data_dir == sample_dir else 0
    )


def test_linked_nodes_have_closer_embeddings(spark, sample_dir):
    vectors = {
        row[:2]: np.array(row.embedding)
        for row in knowledge.graph_node_embeddings(spark, sample_dir).collect()
    }
    graph = load_metabolite_graph(spark, sample_dir)
    assert set(vectors) == set(
        map(tuple, graph.stacked_nodes(graph.schema.nodes).collect())
    )
    edges = sorted(graph.edges("CONTAINS_METABOLITE", "src", "dst").collect())
    pathways = np.array([vectors["pathways", edge.src] for edge in edges])
    members = np.array([vectors["metabolites", edge.dst] for edge in edges])
    negative_samples = np.random.default_rng(0).permutation(members)
    assert (
        np.mean(
            (pathways * members).sum(axis=1) > (pathways * negative_samples).sum(axis=1)
        )
        >= 0.8
    )


def test_non_convergence_logs_a_warning(spark, sample_dir, caplog):
    examples = spark.range(50).selectExpr(
        "string(id % 3) label", "array(id % 3 * 1D, id) features", "1D weight"
    )
    groups = read_table(spark, sample_dir, "protein_groups")
    for fit_kwargs, n_warnings in (({}, 0), ({"max_rounds": 1}, 2)):
        fit_classifier(examples, **fit_kwargs)
        profiles.cluster_profiles(groups, **fit_kwargs)
        assert caplog.text.count("had not converged") == n_warnings
