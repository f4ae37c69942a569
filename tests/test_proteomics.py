import csv
import math
import statistics
from collections import defaultdict

import pytest
from omicweave.graph.store import GraphStore
from omicweave.operators.reshape import MissingColumnsError
from omicweave.plans.proteomics import edges, export, identification, queries
from omicweave.plans.proteomics.groups import read_protein_groups
from omicweave.sources.tables import read_table
from tests import brute_force
from tests.awkward_tables import SAMPLES
from tests.builders import write_lines
from tests.comparison import assert_rows_equal

HEADER = "Protein IDs\tPeptide sequences\tPeptides A\tPeptides b.1\tUnique peptides A\tLFQ intensity A\tLFQ intensity b.1"
LINES = [
    "P1;P2\tCCK;AAK\t2\t0\t2\t100\t0",
    "P3\tAAK;DDR;AAK\t0\t3\t0\t0\t50",
    "P4\t\t0\t0\t0\t\t0",
    "\tEEK;\t1\t1\t1\t7\t8",
]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def experiments(spark, data_dir):
    by_experiment = defaultdict(list)
    for row in (
        read_table(spark, data_dir, "protein_groups").drop("exported_at").collect()
    ):
        by_experiment[row.experiment_id].append(row)
    return by_experiment


def get_measured_intensities(row, samples):
    return [
        value
        for sample in samples
        if brute_force.is_measured(value := row[f"lfq_intensity_{sample}"])
    ]


def read_output_rows(output_dir, name, experiment):
    """Read an output's CSV rows as an external consumer would, asserting that every part file has the header."""
    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in output_dir.glob(f"{name}/experiment={experiment}/*.csv")
    ]
    assert parts and all(part[0] == list(export.OUTPUT_SCHEMAS[name]) for part in parts)
    return sorted(",".join(row) for part in parts for row in part[1:])


def test_file_without_rows_or_samples_produces_empty_outputs(spark, tmp_path):
    path = write_lines(tmp_path / "proteinGroups.txt", "Protein IDs\tPeptide sequences")
    export.export_experiment(spark, path, "E", f"{tmp_path}/out")
    assert [
        read_output_rows(tmp_path / "out", name, "E") for name in export.OUTPUT_SCHEMAS
    ] == [[], [], [], []]


def test_error_lists_missing_columns(spark, tmp_path, awkward_dir):
    path = write_lines(tmp_path / "proteinGroups.txt", "Protein IDs\tPeptides A")
    with pytest.raises(MissingColumnsError, match="Peptide sequences, LFQ intensity A"):
        read_protein_groups(spark, path, "E")
    groups = read_table(spark, awkward_dir, "protein_groups").drop(
        "protein_ids", "lfq_intensity_ctrl_2"
    )
    with pytest.raises(MissingColumnsError, match="protein_ids, lfq_intensity_ctrl_2"):
        export.export_experiments(groups, f"{tmp_path}/out")


def test_graph_load_is_complete_and_idempotent(spark, tmp_path):
    groups = read_protein_groups(
        spark, write_lines(tmp_path / "proteinGroups.txt", HEADER, *LINES), "E"
    )
    store = GraphStore(spark, f"{tmp_path}/store")
    node_counts = {"experiments": 1, "peptides": 4, "proteins": 4, "samples": 2}
    added_counts = store.count_added(edges.load_proteomics_graph(groups, store))
    assert added_counts == node_counts | {
        "MAXQUANT": 4,
        "INFERENCE": 6,
        "QUANTIFICATION": 4,
    }
    assert not edges.load_proteomics_graph(groups, store).new_folders


def test_differential_proteins_match_reference_welch_test(spark, data_dir, experiments):
    expected = []
    for experiment, rows in experiments.items():
        results = []
        for row in rows:
            ctrl, treat = (
                [math.log2(value) for value in get_measured_intensities(row, arm)]
                for arm in (SAMPLES[:4], SAMPLES[4:])
            )
            if len(ctrl) >= 2 and len(treat) >= 2:
                fold_change = 2 ** (statistics.fmean(treat) - statistics.fmean(ctrl))
                results.append(
                    (
                        row.row_id,
                        experiment,
                        len(ctrl),
                        len(treat),
                        fold_change,
                        brute_force.welch_p_value(ctrl, treat),
                    )
                )
        expected += [
            (*result, q)
            for result, q in zip(
                results, brute_force.q_values([result[-1] for result in results])
            )
        ]
    assert_rows_equal(
        queries.differential_proteins(spark, data_dir), expected, tolerance=1e-6
    )


def test_parsimony_matches_reference_greedy_set_cover(spark, data_dir, experiments):
    expected = []
    for experiment, rows in experiments.items():
        protein_peptides = defaultdict(set)
        for row in rows:
            for protein in brute_force.tokens(row.protein_ids):
                protein_peptides[protein] |= brute_force.tokens(row.peptide_sequences)
        expected += [
            (experiment, *selection)
            for selection in brute_force.greedy_cover(protein_peptides)
        ]
    assert_rows_equal(queries.parsimonious_proteins(spark, data_dir), expected)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, experiments):
    values = {
        (experiment, sample): sorted(
            value for row in rows for value in get_measured_intensities(row, [sample])
        )
        for experiment, rows in experiments.items()
        for sample in SAMPLES
    }
    actual = queries.approx_intensity_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * sum(map(bool, values.values()))
    for experiment, sample, percentile, n, intensity in actual:
        ranks = [
            rank
            for rank, value in enumerate(values[experiment, sample], 1)
            if value == intensity
        ]
        assert n == len(values[experiment, sample])
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.001 * n + 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, experiments):
    scopes = {
        **experiments,
        None: [row for rows in experiments.values() for row in rows],
    }
    actual = queries.approx_distinct_peptides(spark, data_dir).collect()
    assert {row.experiment_id: row.n_rows for row in actual} == {
        scope: len(rows) for scope, rows in scopes.items()
    }
    for row in actual:
        for estimate, column in (
            (row.n_peptides, "peptide_sequences"),
            (row.n_proteins, "protein_ids"),
        ):
            exact_count = len(
                set().union(
                    *(
                        brute_force.tokens(group[column])
                        for group in scopes[row.experiment_id]
                    )
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.03)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    groups = spark.range(0, 50_000, 1, 1).selectExpr(
        "string(id % 2) AS experiment_id",
        "concat('P', id % 9001) AS protein_ids",
        "concat(id, ';K') AS peptide_sequences",
    )
    baseline, with_duplicates = (
        identification.estimate_distinct_tokens(df)
        for df in (groups, groups.union(groups).repartition(5))
    )
    assert_rows_equal(with_duplicates.drop("n_rows"), baseline.drop("n_rows").collect())


def test_read_protein_groups_preserves_all_columns_and_supports_q_values(
    spark, tmp_path
):
    header = "Protein IDs\tMol. weight [kDa]\tScore\tPeptide sequences"
    lines = ["P1\t1.50\t30\tAAK", "REV__P2\t2\t20\tCCK", "P3\tNaN\t10\tDDK"]
    groups = read_protein_groups(
        spark, write_lines(tmp_path / "proteinGroups.txt", header, *lines), "E"
    )
    assert_rows_equal(
        groups.select("row_id", "`Mol. weight [kDa]`"),
        [(0, "1.50"), (1, "2"), (2, None)],
    )
    assert_rows_equal(
        identification.compute_decoy_q_values(groups).select("row_id", "q_value"),
        [(0, 0.0), (1, 0.5), (2, 0.5)],
    )
