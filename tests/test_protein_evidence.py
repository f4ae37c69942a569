"""Test protein probabilities, spectral counts and co-regulation against reference implementations and hand-computed cases."""

from collections import defaultdict

import numpy as np
import pytest

from omicweave.operators.neighbours import TILE_VECTORS, NeighbourSearch
from omicweave.operators.small_parts import MAX_PART_SIZE
from omicweave.plans.proteomics import presence, profiles, queries
from omicweave.plans.proteomics.spectra import quantify_from_spectra
from omicweave.sources.tables import TABLE_SCHEMAS, read_table
from tests import brute_force
from tests.awkward_tables import SAMPLES
from tests.builders import frame
from tests.comparison import assert_rows_equal


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_experiment_tables(spark, groups: list[tuple], matches: list[tuple]) -> list:
    schemas = [
        "row_id BIGINT, experiment_id STRING, protein_ids STRING, peptide_sequences STRING"
    ]
    schemas.append(TABLE_SCHEMAS["peptide_matches"])
    numbered = (
        [(n, "E", *row) for n, row in enumerate(rows)] for rows in (groups, matches)
    )
    return [frame(spark, *table) for table in zip(schemas, numbered)]


def test_protein_probabilities_match_reference_and_are_calibrated(
    spark, data_dir, sample_dir
):
    peptide_rows = defaultdict(set)
    protein_peptides = defaultdict(set)
    peptide_proteins = defaultdict(set)
    min_error = {}
    for row in read_table(spark, data_dir, "protein_groups").collect():
        for protein in (
            (row.experiment_id, name) for name in brute_force.tokens(row.protein_ids)
        ):
            for peptide in (
                (row.experiment_id, name)
                for name in brute_force.tokens(row.peptide_sequences)
            ):
                peptide_rows[peptide].add(row.row_id)
                protein_peptides[protein].add(peptide)
                peptide_proteins[peptide].add(protein)
    for _, experiment, _, sequence, error in read_table(
        spark, data_dir, "peptide_matches"
    ).collect():
        if error is not None and 0 <= error <= 1:
            min_error[experiment, sequence] = min(
                error, min_error.get((experiment, sequence), 1)
            )

    group_errors = defaultdict(lambda: 1)
    for peptide, row_ids in peptide_rows.items():
        inflated = presence.ODDS_INFLATION * min_error.get(peptide, 1)
        group_errors[frozenset(row_ids)] *= inflated / (
            inflated + 1 - min_error.get(peptide, 1)
        )
    group_index = {row_ids: n for n, row_ids in enumerate(group_errors)}
    edges = {
        (n, group_index[frozenset(peptide_rows[p])])
        for n, peptides in enumerate(protein_peptides.values())
        for p in peptides
    }
    protein, peptide_group = np.array(list(edges)).T
    edge_probs = (
        presence.MAX_PEPTIDE_PROBABILITY
        * (1 - np.array(list(group_errors.values())))[peptide_group]
    )
    protein_probs = np.ones(len(protein_peptides))
    for _ in range(300):
        weights = protein_probs[protein] + presence.BASE_CLAIM_WEIGHT
        protein_probs = 1 - np.exp(
            np.bincount(
                protein,
                np.log(
                    1
                    - edge_probs
                    * weights
                    / np.bincount(peptide_group, weights)[peptide_group]
                ),
            )
        )

    actual = {
        row[:2]: row
        for row in queries.probabilistic_protein_inference(spark, data_dir).collect()
    }
    unique_peptides = {
        key: [p for p in peptides if len(peptide_proteins[p]) == 1]
        for key, peptides in protein_peptides.items()
    }
    expected = [
        (*key, len(peptides), len(unique_peptides[key]), key[1].startswith("REV__"))
        for key, peptides in protein_peptides.items()
    ]
    assert_rows_equal([row[:-1] for row in actual.values()], expected)
    assert [actual[key].probability for key in protein_peptides] == pytest.approx(
        protein_probs, abs=1e-5
    )
    if data_dir == sample_dir:
        confident_rows = [row for row in actual.values() if row.probability >= 0.9]
        supported_proteins = [
            key
            for key, peptides in unique_peptides.items()
            if any(min_error.get(p, 1) <= 0.01 for p in peptides)
        ]
        subset_proteins = [
            key
            for key, peptides in protein_peptides.items()
            if any(
                peptides < protein_peptides[other]
                for other in peptide_proteins[min(peptides)]
            )
        ]
        assert (
            np.mean([row.probability for row in actual.values() if row.is_decoy])
            <= 0.35
        )
        assert sum(row.is_decoy for row in confident_rows) <= 5 + sum(
            1 - row.probability for row in confident_rows
        )
        assert (
            np.mean([actual[key].probability >= 0.9 for key in supported_proteins])
            >= 0.95
        )
        assert np.mean([actual[key].probability for key in subset_proteins]) <= 0.6


def test_shared_peptides_favour_proteins_with_unique_evidence_and_weak_matches_score_low(
    spark,
):
    groups = [
        ("A", "a;shared"),
        ("B", "shared"),
        ("weak", "w"),
        ("REV__1", "d"),
        ("unseen", "u"),
    ]
    matches = [
        ("s", "a", 1e-6),
        ("s", "shared", 1e-6),
        ("s", "w", 0.5),
        ("s", "d", 0.5),
        ("s", "u", 1.5),
    ]
    actual = presence.compute_protein_probabilities(
        *make_experiment_tables(spark, groups, matches)
    ).select("uniprot_id", "probability")
    actual = dict(actual.collect())
    assert actual["A"] > 0.99 and actual["B"] < 0.25 and actual["unseen"] == 0
    assert actual["weak"] == actual["REV__1"] == pytest.approx(0.09)


def test_distributed_and_task_local_inference_converge_to_same_probabilities(
    spark, configure, caplog
):
    groups = [
        ("A", "a;s;x"),
        ("B", "b;s;t"),
        ("C", "c;d;t"),
        ("D;E", "u;v"),
        ("F", "w"),
        ("subset", "x"),
    ]
    tables = make_experiment_tables(
        spark, groups, [("s", peptide, 1e-4) for peptide in "abcdstuvwx"]
    )
    task_local_rows = presence.compute_protein_probabilities(*tables).collect()
    configure(MAX_PART_SIZE.key, 0)
    with caplog.at_level("INFO", presence.logger.name):
        assert_rows_equal(
            presence.compute_protein_probabilities(*tables), task_local_rows
        )
    assert caplog.records[-1].args[0] < 30


@pytest.mark.parametrize(
    "sample_rows, tile",
    [(20_000, 1_000), (40, 7)],
    ids=["default", "small_sample_and_tiles"],
)
def test_coregulation_search_has_high_recall_and_exact_cosine_similarity(
    spark, configure, data_dir, sample_rows, tile
):
    groups = read_table(spark, data_dir, "protein_groups")
    first_profiles = defaultdict(dict)
    for row in sorted(groups.collect(), key=lambda row: row.row_id):
        values = [row[f"lfq_intensity_{sample}"] for sample in SAMPLES]
        protein = (
            row.protein_ids.split(";")[0] if brute_force.tokens(row.protein_ids) else ""
        )
        if (
            protein
            and not protein.startswith(("REV__", "CON__"))
            and all(map(brute_force.is_measured, values))
        ):
            first_profiles[row.experiment_id].setdefault(
                protein, np.log2(values) - np.log2(values).mean()
            )
    names = [
        name
        for name in set().union(*first_profiles.values())
        if sum(name in by_protein for by_protein in first_profiles.values()) >= 2
    ]
    means = [
        np.mean(list(by_protein.values()), axis=0)
        for by_protein in first_profiles.values()
    ]
    vectors = np.array(
        [
            np.ravel(
                [
                    by_protein.get(n, mean) - mean
                    for by_protein, mean in zip(first_profiles.values(), means)
                ]
            )
            for n in names
        ]
    )
    unit_vectors = [
        (name, x / norm)
        for name, x in zip(names, vectors)
        if (norm := np.linalg.norm(x)) > 1e-6
    ]
    cosine = {(a, b): x @ y for a, x in unit_vectors for b, y in unit_vectors if a != b}
    ranked = {
        a: sorted(
            (b for b in names if cosine.get((a, b), 0) >= 0.3),
            key=lambda b: -cosine[a, b],
        )
        for a in names
    }
    expected_pairs = {(a, b) for a in names for b in ranked[a][:10]}

    configure(TILE_VECTORS.key, tile)
    actual = profiles.find_coregulated_proteins(
        groups, NeighbourSearch(max_sample_rows=sample_rows)
    ).collect()
    assert len({row[:2] for row in actual}) == len(actual) <= len(expected_pairs)
    assert len(expected_pairs & {row[:2] for row in actual}) >= 0.95 * len(
        expected_pairs
    )
    for a, b, similarity, n_experiments in actual:
        assert similarity == pytest.approx(cosine[a, b]) and similarity >= 0.3
        assert n_experiments == sum(
            a in by_protein and b in by_protein
            for by_protein in first_profiles.values()
        )
