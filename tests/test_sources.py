import sqlite3
from contextlib import closing

import pytest
from pyspark.errors import PySparkException

from omicweave.operators.keyed import first_per_key
from omicweave.sources.lines import DelimitedFile, read_lines
from omicweave.sources.sqlite import read_sqlite
from tests.builders import frame, write_lines
from tests.comparison import assert_rows_equal
from tests.work import collect_stage_metrics


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(1, 2_000)]
    for name in ("a/one.txt", "b/c/two.txt"):
        write_lines(tmp_path / name, *lines)
    assert_rows_equal(
        read_lines(spark, str(tmp_path)).drop("file_path"),
        2 * list(enumerate(lines, 1)),
    )


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, configure):
    lines = [f"line {n}" for n in range(1, 2_000)]
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    lines_df = read_lines(spark, write_lines(tmp_path / "one.txt", *lines))
    configure("spark.sql.files.maxPartitionBytes", 3_333)
    assert_rows_equal(lines_df.drop("file_path"), enumerate(lines, 1))


@pytest.mark.parametrize("gap", [[], [""]], ids=["dense", "empty_lines"])
def test_row_numbering_avoids_full_shuffle_unless_data_has_empty_lines(
    spark, tmp_path, configure, gap
):
    configure("spark.sql.files.maxPartitionBytes", 4_000)
    for name, numbers in (
        ("a.tsv", range(3_000)),
        ("b.tsv", []),
        ("c.tsv", range(3_000, 5_000)),
    ):
        write_lines(tmp_path / name, "", "n", *gap, *map(str, numbers))
    with collect_stage_metrics(spark) as metrics:
        rows = (
            DelimitedFile(spark, str(tmp_path), header_line=2)
            .table({"n": "n"})
            .filter("n LIKE '%00'")
            .collect()
        )
    assert_rows_equal(rows, [(str(n), n) for n in range(100, 5_000, 100)])
    assert gap or (metrics.rows_shuffled < 50 and metrics.rows_written < 50)


def test_delimited_file_raises_on_header_mismatch_between_part_files(spark, tmp_path):
    write_lines(tmp_path / "a.tsv", "id\tname", "1\tx")
    write_lines(tmp_path / "b.tsv", "name\tid", "y\t2")
    with pytest.raises(PySparkException, match="Another header"):
        DelimitedFile(spark, str(tmp_path)).select(["id"]).filter("id = '1'").collect()


def test_delimited_file_skips_lines_before_header(spark, tmp_path):
    path = write_lines(
        tmp_path / "peaks.tsv",
        "note",
        "",
        "id\tname.1\tid\r",
        '1\t"a\tb"\t9\r',
        "",
        "2\tnull",
        "3",
    )
    df = (
        DelimitedFile(spark, path, header_line=3)
        .select(["name.1", "id"])
        .drop("file_path")
    )
    assert_rows_equal(df, [(4, "a\tb", "1"), (6, None, "2"), (7, None, "3")])


def test_delimited_file_raises_on_malformed_line_or_missing_header(spark, tmp_path):
    path = write_lines(tmp_path / "peaks.tsv", "id", "1", "2\ttoo many")
    with pytest.raises(PySparkException, match="Broken line 3"):
        DelimitedFile(spark, path).select(["id"]).collect()
    with pytest.raises(ValueError, match="header on line 5"):
        DelimitedFile(spark, path, header_line=5)


def test_read_sqlite_reads_all_rows_across_partitions(spark, tmp_path):
    path = str(tmp_path / "a library?.db")
    rows = [(n * n - 50, n / 2, f"name {n}") for n in range(900)]
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            'CREATE TABLE "the table" (ID INTEGER PRIMARY KEY, "m/z" REAL, name)'
        )
        connection.executemany(
            'INSERT INTO "the table" VALUES (?, ?, ?)', [*rows, (-99, "unknown", 7)]
        )
    df = read_sqlite(spark, path, "the table", bytes_per_task=8_000)
    assert df.rdd.getNumPartitions() > 2
    assert_rows_equal(df, [*rows, (-99, None, "7")])
    text_df = read_sqlite(
        spark, path, "the table", columns=["m/z", "ID"], as_text=["m/z"]
    )
    assert_rows_equal(text_df.filter("ID = -99"), [("unknown", -99)])
    with pytest.raises(ValueError, match="no table"):
        read_sqlite(spark, path, "another")


def test_read_sqlite_balances_partitions_with_outlier_rowid_and_pushes_down_predicate(
    spark, tmp_path
):
    path = str(tmp_path / "library.db")
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute("CREATE TABLE entries (ID INTEGER PRIMARY KEY, name TEXT)")
        connection.executemany(
            "INSERT INTO entries VALUES (?1, 'name ' || ?1)",
            zip([*range(4_000), 2**63 - 1]),
        )
    partition_ids_df = read_sqlite(
        spark, path, "entries", bytes_per_task=10_000
    ).selectExpr("spark_partition_id() AS task")
    partition_sizes = [
        n_rows for _, n_rows in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 4_001 and max(partition_sizes) < 800
    filtered_df = read_sqlite(
        spark,
        path,
        "entries",
        columns=["ID"],
        where="name GLOB ? OR ID = 7",
        parameters=["* 123?"],
    )
    assert_rows_equal(filtered_df, zip([7, *range(1_230, 1_240)]))


def test_read_sqlite_merges_schemas_across_files(spark, tmp_path):
    files = {
        "a.db": ("n INTEGER, energy INTEGER", (1, 20)),
        "b.db": ("energy TEXT, mass REAL", ("ramp", 1.5)),
    }
    for name, (columns, row) in files.items():
        with closing(sqlite3.connect(tmp_path / name)) as connection, connection:
            connection.execute(f"CREATE TABLE entries ({columns})")
            connection.execute("INSERT INTO entries VALUES (?, ?)", row)
    df = read_sqlite(spark, [str(tmp_path / name) for name in files], "entries")
    assert_rows_equal(df, [(1, "20", None), (None, "ramp", 1.5)])
