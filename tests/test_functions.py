import pytest
from pyspark.sql.functions import transform

from omicweave.functions.cells import split_csv_line, unquote_cell
from omicweave.functions.chemistry import (
    atom_counts,
    is_inchikey,
    monoisotopic_mass,
    inchikey_skeleton,
)
from omicweave.functions.expressions import map_literal_values, is_in
from omicweave.functions.numbers import parse_double
from omicweave.functions.text import (
    distinct_tokens,
    normalize_name,
    is_present,
    split_list,
    replace_prefix,
)
from tests.builders import frame

KEY = "QNAYBMKLOCPYGJ-REOHCLBHSA-N"


def evaluate_column(spark, column, inputs):
    return dict(
        frame(spark, "text STRING", [(text,) for text in inputs])
        .select("text", column)
        .collect()
    )


def assert_column_results(spark, column, cases):
    assert evaluate_column(spark, column, cases) == cases


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "2.1602E+07": 21602000.0,
        "1e-999": 0.0,
    }
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "12,5",
        "1d",
        "0x1p3",
        "1 2",
        "1\n",
        "\t1",
        "٣",
        ".",
        "",
        None,
    ]
    assert_column_results(spark, parse_double("text"), valid | dict.fromkeys(invalid))


def test_missing_value_markers_require_exact_match(spark):
    assert_column_results(
        spark,
        is_present("text"),
        {"NA": False, "": False, None: False, "null": False, " NA": True, "Null": True},
    )


def test_split_list_keeps_empty_and_duplicate_tokens(spark):
    assert_column_results(
        spark,
        split_list("text"),
        {"a;;a; b;": ["a", "", "a", " b", ""], "NA;x": ["NA", "x"], "NA": None},
    )
    assert_column_results(spark, split_list("text", "|"), {"a|b.c": ["a", "b.c"]})
    assert_column_results(
        spark, distinct_tokens("text"), {"b;;a;b;": ["b", "a"], ";": [], None: None}
    )


def test_normalize_name_lowercases_and_trims_only_spaces(spark):
    assert_column_results(
        spark, normalize_name("text"), {"  Β-Alanine ": "β-alanine", "\tA\n": "\ta\n"}
    )


def test_replace_prefix_matches_only_at_start(spark):
    assert_column_results(
        spark,
        replace_prefix("text", "Peptides ", "LFQ "),
        {"Peptides µ.1": "LFQ µ.1", "Razor Peptides a": None},
    )


def test_literals_support_quotes_and_backslashes(spark):
    assert_column_results(
        spark,
        is_in("text", ["it's", "a\\b"]),
        {"it's": True, "a\\b": True, "ab": False},
    )
    assert_column_results(
        spark,
        map_literal_values("text", {"it's": ["a", "\\"]}),
        {"it's": ["a", "\\"], "other": None},
    )


def test_cell_parsing_follows_csv_quoting_rules(spark):
    long_cell = 'x""' * 20_000
    cases = {
        "a,,b": ["a", None, "b"],
        '"",",","a""b",': ["", ",", 'a"b', None],
        'a"b, "c",C\\,"C\\"': ['a"b', ' "c"', "C\\", "C\\"],
        f'"{long_cell}"': ['x"' * 20_000],
        '"a",' * 20_000: ["a"] * 20_000 + [None],
        # These lines are intentionally malformed.
        '"open,b': None,
        '"a"b,c': None,
        'a,"b""': None,
        '"': None,
    }
    assert_column_results(
        spark, transform(split_csv_line("text", ","), unquote_cell), cases
    )


def test_atom_counts_sum_repeated_elements(spark):
    cases = {
        "CH3COOH": [2, 4, 0, 2, 0, 0],
        "SP0": [0, 0, 0, 0, 0, 1],
        "NaCl": None,
        "C12345": None,
        "": None,
    }
    assert_column_results(spark, atom_counts("text"), cases)
    masses = evaluate_column(spark, monoisotopic_mass("text"), ["C6H12O6", "C6H12O6+"])
    assert masses == {"C6H12O6": pytest.approx(180.063388), "C6H12O6+": None}


def test_inchikey_validation_and_skeleton_extraction(spark):
    assert_column_results(
        spark, is_inchikey("text"), {KEY: True, KEY + "\n": False, KEY.lower(): False}
    )
    assert_column_results(
        spark, inchikey_skeleton("text"), {KEY: "QNAYBMKLOCPYGJ", "QNAYBMKLOCPYG": None}
    )
