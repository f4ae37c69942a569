"""Generate small synthetic test tables in which nearly every value is an edge case.

Values are sampled from short lists to produce duplicate keys, rank ties and join matches. They include nulls, empty
and padded strings, missing-value markers, quotes, line breaks, non-BMP Unicode characters, NaN and infinities.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from omicweave.graph.catalog import METABOLITE_GRAPH, REACTION_GRAPH
from omicweave.graph.schema import GraphSchema, collect_properties

SAMPLES = [f"{condition}_{n}" for condition in ("ctrl", "treat") for n in range(1, 5)]
EXPERIMENTS = ["E1", "E1", "E1", "E1", "e1", "17", "", "a/b=c%20 d", "µ'\""]
KEYS = [
    "17",
    "17.0",
    "017",
    "P1",
    "p1",
    " P1",
    "P2",
    "P3",
    "P5",
    "P10",
    "",
    "NaN",
    "E1",
    "ｚ",
    "𝒜",
    'q"r,s',
    "t\nu",
]
INCHIKEYS = [f"{letter * 14}-{second * 10}-N" for letter in "ABGHK" for second in "XY"]
MALFORMED_INCHIKEYS = [
    None,
    "",
    "null",
    "Internal Standard",
    "AAAA",
    INCHIKEYS[0].lower(),
    INCHIKEYS[1] + "\n",
    'a,"b"\r\nc ',
]
NAMES = [
    "Alanine",
    "alanine ",
    "ALANINE",
    "Alanin",
    "lanine",
    "Aniline",
    "β-Alanine",
    "Β-ALANINE",
    "𝒜lanine",
    "ab",
    "x",
    "w/o MS2:Serine",
    "W/O MS2:Serine",
    "Serine",
    "\tSerine",
    '2"-O,\\',
    "two\nlines",
    "NA",
    "",
    " ",
    None,
]
FORMULAS = [
    "C2H4O2",
    "CH3COOH",
    "C6H12O6",
    "H2O",
    "C0",
    "S9999",
    "C12345",
    "NaCl",
    "c2h4",
    "C2H4\n",
    "",
    "null",
    None,
]
NUMERIC_STRINGS = [
    "60.02113",
    " 18.0106 ",
    "100",
    "100.0005",
    "100.001",
    "1e2",
    "+.5",
    "3.",
    "3.2",
    "0",
    "-0",
    "-1",
    "2",
    "1e999",
    "NaN",
    "Infinity",
    "12,5",
    "1d",
    "0x10",
    "٣",
    "1\n",
    "\t1",
    ".",
    "",
    None,
]
EDGE_CASE_NUMBERS = [0.0, -0.0, -5.0, None, math.nan, math.inf, -math.inf]
PEPTIDES = [
    "AAK",
    "aak",
    " AAK",
    "CCK",
    "DDR",
    "EEK",
    "FFK",
    "GGR",
    "HHK",
    "IIK",
    "",
    "NA",
    'K"R',
    "L,M",
    "#K",
]


def write_edge_case_tables(data_dir: Path, seed: int, scale: int = 1) -> str:
    """Write all ten tables to ``data_dir`` and return its path. The tables are empty if ``scale`` is 0."""
    rng = random.Random(seed)
    tables = {
        "protein_groups": _generate_protein_groups(rng, 90 * scale),
        "alignments": _generate_alignments(rng, 300 * scale),
        "library_compounds": _generate_library(rng, 70 * scale),
        "structures": _generate_structures(rng, 40 * scale),
        "met_nodes": _nodes(rng, METABOLITE_GRAPH, 330 * scale),
        "met_edges": _generate_edges(
            rng, METABOLITE_GRAPH, 600 * scale, ["a", "b", "", None]
        ),
        "rxn_nodes": _nodes(rng, REACTION_GRAPH, 200 * scale),
        "rxn_edges": _generate_edges(
            rng,
            REACTION_GRAPH,
            330 * scale,
            ["substrate", "product"] * 5 + ["Product", "", None],
        ),
        "inbox_lines": _generate_inbox(rng, 12 * scale),
        "peptide_matches": _generate_matches(random.Random(seed), 600 * scale),
    }
    for name, columns in tables.items():
        n_rows = len(next(iter(columns.values())))
        ids = pa.array(rng.sample(range(-2 * n_rows, 3 * n_rows), n_rows), pa.int64())
        pq.write_table(
            pa.table(
                {"structure_id" if name == "structures" else "row_id": ids, **columns}
            ),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _random_array(
    rng: random.Random, values: list, n: int, dtype: pa.DataType = pa.string()
) -> pa.Array:
    return pa.array(rng.choices(values, k=n), dtype)


def _random_amounts(rng: random.Random, n: int) -> pa.Array:
    typical_values = [0.1] * 12 + [rng.lognormvariate(10, 2) for _ in range(25)]
    return _random_array(rng, typical_values + EDGE_CASE_NUMBERS, n, pa.float64())


def _random_timestamps(rng: random.Random, n: int) -> pa.Array:
    midnights = [datetime(2024, 3, 1, tzinfo=UTC), datetime(1970, 1, 1, tzinfo=UTC)]
    timestamps = [
        midnight + timedelta(microseconds=offset)
        for midnight in midnights
        for offset in (-1, 0)
    ]
    return _random_array(rng, [*timestamps, None], n, pa.timestamp("us", "UTC"))


def _random_delimited_lists(
    rng: random.Random, tokens: list[str], n: int, max_tokens: int
) -> pa.Array:
    values = [
        ";".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(50)
    ]
    return _random_array(rng, [*values, None, "", "nan", ";", "#N/A"], n)


def _generate_protein_groups(rng: random.Random, n: int) -> dict[str, pa.Array]:
    proteins = [key for key in KEYS if "\n" not in key] + [
        "REV__P1",
        "REV__P2",
        "REV__",
        "rev__P1",
        "CON__P3",
    ]
    return {
        "experiment_id": _random_array(
            rng, EXPERIMENTS * 4 + ["rare 1", "rare 2", "rare 3"], n
        ),
        "exported_at": _random_timestamps(rng, n),
        "protein_ids": _random_delimited_lists(rng, proteins, n, 3),
        "peptide_sequences": _random_delimited_lists(rng, PEPTIDES, n, 4),
        "score": _random_array(
            rng, [1.0, 2.0, 2.5, 30.0, 300.0] * 3 + EDGE_CASE_NUMBERS, n, pa.float64()
        ),
        **{
            f"peptides_{sample}": _random_array(rng, [0, 3, None], n, pa.int32())
            for sample in SAMPLES
        },
        **{f"lfq_intensity_{sample}": _random_amounts(rng, n) for sample in SAMPLES},
    }


def _generate_matches(rng: random.Random, n: int) -> dict[str, pa.Array]:
    error_probabilities = (
        [1e-9, 1e-4, 0.001, 0.002] * 4 + [0.01, 0.03, 0.5, 1.0, 1.5] + EDGE_CASE_NUMBERS
    )
    return {
        "experiment_id": _random_array(
            rng, [*EXPERIMENTS, "rare 1", "rare 2", "without groups"], n
        ),
        "sample_name": _random_array(rng, [*SAMPLES[:3], "", None], n),
        "peptide_sequence": _random_array(rng, [*PEPTIDES, "UNLISTED", None], n),
        "error_probability": _random_array(rng, error_probabilities, n, pa.float64()),
    }


def _generate_alignments(rng: random.Random, n: int) -> dict[str, pa.Array]:
    return {
        "experiment_id": _random_array(rng, EXPERIMENTS, n),
        "exported_at": _random_timestamps(rng, n),
        "ion_mode": _random_array(
            rng, ["Positive", "Negative"] * 4 + ["positive", ""], n
        ),
        "alignment_id": _random_array(rng, [0, None], n, pa.int64()),
        "average_rt_min": _random_array(
            rng,
            [0.3, 0.5, 0.7, 2.0, 3.0, 3.1, 3.4, 100.0] * 3 + EDGE_CASE_NUMBERS,
            n,
            pa.float64(),
        ),
        "average_mz": _random_array(
            rng,
            [0.5, 2.0, 3.0, 99.999, 100.0, 100.001, 100.002] * 3 + EDGE_CASE_NUMBERS,
            n,
            pa.float64(),
        ),
        "metabolite_name": _random_array(
            rng, [*NAMES, "Alnine", "Serene", "y", "a-Alanine"], n
        ),
        "adduct_type": _random_array(rng, ["[M+H]+", "null", "", None], n),
        "post_curation_result": _random_array(rng, ["checked", " NA", "N/A", None], n),
        "formula": _random_array(rng, FORMULAS, n),
        "inchikey": _random_array(rng, INCHIKEYS * 2 + MALFORMED_INCHIKEYS, n),
        **{f"height_{sample}": _random_amounts(rng, n) for sample in SAMPLES},
    }


def _generate_library(rng: random.Random, n: int) -> dict[str, pa.Array]:
    numbers = [1.5, 2.0, 7.25] * 4 + EDGE_CASE_NUMBERS
    return {
        "library_file": _random_array(rng, ["pos", "neg"] * 4 + ["POS"], n),
        "entry_id": _random_array(rng, [-1, 0, 1, 2, 2**62, None], n, pa.int64()),
        "inchikey": _random_array(rng, INCHIKEYS + MALFORMED_INCHIKEYS, n),
        "compound_name": _random_array(rng, NAMES, n),
        "formula": _random_array(rng, FORMULAS, n),
        **{
            name: _random_array(rng, numbers, n, pa.float64())
            for name in ("precursor_mz", "retention_time", "cross_section")
        },
        "collision_energy": _random_array(
            rng, ["20", "020", "20.0", "ramp 10-40", "", None], n
        ),
    }


def _generate_structures(rng: random.Random, n: int) -> dict[str, pa.Array]:
    return {
        "compound_id": _random_array(rng, [*range(-2, 20), 2**62], n, pa.int64()),
        "structure_text": _random_array(rng, INCHIKEYS * 2 + MALFORMED_INCHIKEYS, n),
        "structure_type": _random_array(
            rng, ["InChIKey"] * 9 + ["inchikey", "InChIKey ", "mol", None], n
        ),
        "dimensions": _random_array(rng, ["1D", None], n),
    }


def _nodes(rng: random.Random, schema: GraphSchema, n: int) -> dict[str, pa.Array]:
    numeric_properties = (
        "mw",
        "monoisotop_mass",
        "molecular_weight",
        "met_count",
        "precursor_mz",
        "retention_time",
        "replicate",
    )
    values_by_property = {
        **dict.fromkeys(numeric_properties, NUMERIC_STRINGS[:9] * 3 + NUMERIC_STRINGS),
        **dict.fromkeys(("mol_formula", "chemical_formula"), FORMULAS),
        "inchi_key": INCHIKEYS * 2 + MALFORMED_INCHIKEYS,
        "class_level_name": ["super_class", "class", "Super_Class", None],
        "pathway_category": ["disease", "Disease", "metabolic", None],
        "gene_name": ["vuxA", "vuxA", "VUXA", "vuxA ", "abcD", "", None],
        "sample_condition": ["ctrl", "", None],
        "ion_mode": ["Positive", None],
    }
    return {
        "load_no": _random_array(rng, [-1, 1, 7], n, pa.int32()),
        "file_name": _random_array(
            rng,
            [spec.file_name for spec in schema.nodes] * 4
            + ["Metabolites", "has_class"],
            n,
        ),
        "node_key": _random_array(rng, KEYS * 3 + [None], n),
        **{
            name: _random_array(rng, values_by_property.get(name, NAMES), n)
            for name in collect_properties(schema.nodes)
        },
    }


def _generate_edges(
    rng: random.Random, schema: GraphSchema, n: int, property_values: list
) -> dict[str, pa.Array]:
    endpoint_keys = KEYS * 2 + [None, "p2 ", "P3.0", "unknown"]
    return {
        "load_no": _random_array(rng, [-1, 1, 3, 7], n, pa.int32()),
        "file_name": _random_array(
            rng, [spec.file_name for spec in schema.edges] * 8 + ["metabolites", ""], n
        ),
        "src_key": _random_array(rng, endpoint_keys, n),
        "dst_key": _random_array(rng, endpoint_keys, n),
        **{
            name: _random_array(rng, property_values, n)
            for name in collect_properties(schema.edges)
        },
    }


def _generate_inbox(rng: random.Random, n_folders: int) -> dict[str, pa.Array]:
    peak_headers = [
        "Alignment ID",
        "Average Rt(min)",
        "Average Mz",
        "Metabolite name",
        "Adduct type",
        "Post curation result",
        "Formula",
        "INCHIKEY",
        "inchikey",
    ]
    group_headers = [
        "Protein IDs",
        "Peptide sequences",
        "Peptides",
        "Unique peptides a",
    ]
    group_headers += [
        prefix + name
        for name in ("a", "A", "5µ.1 x", "")
        for prefix in ("Peptides ", "LFQ intensity ")
    ]
    file_formats = {
        "proteinGroups.txt": ("\t", 1, group_headers),
        "positive.tsv": ("\t", 5, peak_headers),
        "negative.tsv": ("\t", 5, peak_headers),
        "chem_props.csv": (
            ",",
            1,
            [
                "chem_source_id",
                "inchi",
                "iso_smiles",
                "mw",
                "monoisotop_mass",
                "common_name",
            ],
        ),
        "metabolite_class.csv": (
            ",",
            1,
            ["metabolite_class_id", "meatbolite_class_id", "class_name", "source"],
        ),
        "notes.txt": (",", 1, ["note"]),
    }
    rows = []
    for folder in (f"new {n}+%41=µ" if n % 3 else str(n) for n in range(n_folders)):
        for file_name, (delimiter, header_line, column_names) in file_formats.items():
            lines = _generate_file_lines(rng, delimiter, header_line, column_names)
            rows += [
                (folder, file_name, line_no, text)
                for line_no, text in enumerate(lines, 1)
            ]
    rng.shuffle(rows)
    types = {
        "folder": pa.string(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
    return {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }


def _generate_file_lines(
    rng: random.Random, delimiter: str, header_line: int, column_names: list[str]
) -> list[str]:
    """Generate a delimited file that may have missing, duplicate or quoted column names and malformed lines."""
    header = [
        name for name in column_names if rng.random() > 0.4 / len(column_names)
    ] + rng.sample([*column_names, "", "extra"], 2)
    header = [
        f'"{name}"' if rng.random() < 0.2 else name
        for name in rng.sample(header, len(header))
    ]
    valid_fields = [
        "P1;P2",
        "P1;;P1;",
        "1.5",
        " 2e3 ",
        "0",
        "-0.0",
        "12,5"[: 4 if delimiter == "\t" else 2],
        "NA",
        '"NA"',
        "",
        '""',
    ]
    valid_fields += [
        "w/o MS2:x",
        '""""',
        f'"a{delimiter}""b"""',
        'a"b',
        ' "a"',
        "C\\",
        '"C\\"',
        *INCHIKEYS[:4],
    ]
    malformed_fields = ['"open', '"a"b', '"', '"a""']
    field_counts = [len(header)] * 8 + [0, 1, len(header) - 1, len(header) + 1]
    data_lines = [
        delimiter.join(
            rng.choices(
                valid_fields * 12 + malformed_fields, k=rng.choice(field_counts)
            )
        )
        for _ in range(8)
    ]
    lines = (
        ["preamble"] * (header_line - 1 - (rng.random() < 0.1))
        + [delimiter.join(header)]
        + data_lines
    )
    if rng.random() < 0.08:
        lines[header_line - 1] = '"' + delimiter.join(column_names)
    return lines[: rng.choice([len(lines)] * 9 + [1])]
