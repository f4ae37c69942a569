"""Tests for ingesting directory trees of input files. The malformed lines are synthetic."""

import pytest
from omicweave.graph.catalog import METABOLITE_CLASS
from omicweave.plans.intake import curation
from omicweave.plans.intake.files import read_directory_lines
from omicweave.plans.intake.ingest import ingest_node_files
from omicweave.plans.metabolomics.annotations import HEADERS
from omicweave.plans.metabolomics.peaks import compute_fold_changes
from tests.builders import write_lines
from tests.comparison import assert_rows_equal

SPECIAL_CHARS_FOLDER = "2024/run 1+5%µ"


@pytest.fixture
def inbox(tmp_path):
    root = tmp_path / "in box"
    header = "LFQ intensity a.1\tLFQ intensity pool\tPeptides a.1\tPeptide sequences\tProtein IDs"
    write_lines(
        root / SPECIAL_CHARS_FOLDER / "proteinGroups.txt",
        header,
        "5\t1\t1\tK\tP1;P2",
        "0\t1\t1\tK\tP3",
        '"open',
        "x\t\t\t\tP4",
    )
    write_lines(root / "007/proteinGroups.txt", "Protein IDs\tPeptides b", "P5\t1")
    peaks = [
        "0\t1.5\t90\talanine\t\t\t\tK1",
        "1\t2\t91\tw/o MS2:x\t\t\t\tK1",
        "2\t2\t92\tlong\t\t\t\tK1\textra",
    ]
    write_lines(
        root / "007/negative.tsv", "", "", "", "", "\t".join(HEADERS.values()), *peaks
    )
    write_lines(root / "007/positive.tsv", "too short")
    write_lines(
        root / "007/metabolite_class.csv",
        "class_name,meatbolite_class_id",
        "first,1",
        "keyless,",
    )
    write_lines(
        root / "008/metabolite_class.csv",
        "metabolite_class_id,source",
        "1,second",
        '2,""',
    )
    write_lines(root / "008/chem_props.csv")
    write_lines(root / "notes.txt", "hello")
    return str(root)


def read_quarantine(spark, folder):
    return spark.read.parquet(f"{folder}/quarantine").select(
        "folder", "line_no", "reason", "missing_columns"
    )


def test_node_files_merge_across_folders(spark, inbox, tmp_path):
    nodes = ingest_node_files(
        read_directory_lines(spark, inbox), METABOLITE_CLASS, str(tmp_path)
    )
    assert_rows_equal(
        nodes, [("1", None, None, "first", None), ("2", None, None, None, "")]
    )
    assert_rows_equal(read_quarantine(spark, tmp_path), [("007", 3, "null_key", None)])


def test_curation_accepts_fdr_of_exactly_one_percent_and_keeps_all_columns(
    spark, tmp_path
):
    lines = [
        "500\tREV__1\tA\t",
        *(f"{n}\tP{n}\tA\tNA" for n in range(2, 101)),
        "1\tCON__1\tA",
        "0\tREV__2\tA",
    ]
    lines += ["0\tlate\tA\t 1", "high\tP\tA"]
    write_lines(
        tmp_path / "in/E/proteinGroups.txt",
        "Score\tProtein IDs\tPeptide sequences\tNote",
        *lines,
    )
    curated = curation.curate_protein_group_tree(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    expected_counts = [
        ("accepted", 99),
        ("decoy", 2),
        ("contaminant", 1),
        ("uncertain", 1),
        ("unranked", 1),
    ]
    assert_rows_equal(curated.groupBy("status").count(), expected_counts)
    assert curated.filter("protein_ids = 'late'").first().other_cells == [
        "Note= 1",
        "Peptide sequences=A",
    ]
    accepted_row = (
        spark.read.parquet(f"{tmp_path}/out/accepted").filter("score = 2").first()
    )
    assert accepted_row.columns == {
        "Score": "2",
        "Protein IDs": "P2",
        "Peptide sequences": "A",
        "Note": None,
    }


def test_computes_fold_changes_by_sample_class_from_ingested_heights(spark, tmp_path):
    preamble = [
        "Class\twt\twt\tko\twt",
        '"broken',
        "Injection order\t1\t2\t3\tAverage",
        "Batch ID\t1\tNA",
    ]
    header = "\t".join(["first", "a", "b", "c", "mean", *HEADERS.values()])
    peaks = [
        f"9\t2\t0\t6\t1\t0\t1.5\t90\t{name}\t\t\t\tK"
        for name in ("alanine", "w/o MS2:alanine")
    ]
    write_lines(tmp_path / "in/E/negative.tsv", *preamble, header, *peaks)
    ingested = curation.ingest_height_tree(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected = [
        ("first", None, None, None, None, 9.0),
        ("a", "wt", None, "1", "1", 2.0),
    ]
    expected += [("b", "wt", None, "2", None, 0.0), ("c", "ko", None, "3", None, 6.0)]
    assert_rows_equal(ingested.selectExpr("inline(heights)"), expected)
    assert_rows_equal(
        compute_fold_changes(ingested, "wt", "ko").drop("row_id"),
        [("E", "K", "Negative", 2.0, 6.0, 3.0)],
    )
