"""Formats of the input files that labs deliver."""

from dataclasses import dataclass

from omicweave.graph.catalog import CHEM_PROPS, METABOLITE_CLASS
from omicweave.graph.schema import NodeSpec
from omicweave.plans.metabolomics import annotations
from omicweave.plans.proteomics import groups


@dataclass(frozen=True)
class FileFormat:
    """The file names, layout and required header columns of an input format.

    Each entry of ``required`` lists the accepted names of one column, with the canonical name first. If
    ``has_samples`` is set, every declared sample also requires an intensity column.
    """

    file_names: tuple[str, ...]
    separator: str
    header_line: int
    required: tuple[tuple[str, ...], ...]
    has_samples: bool = False


def build_node_format(spec: NodeSpec) -> FileFormat:
    """Build the format of a node table's import file."""
    return FileFormat((f"{spec.file_name}.csv",), ",", 1, (spec.key_headers,))


ION_MODE_BY_FILE = {
    "positive.tsv": annotations.POSITIVE,
    "negative.tsv": annotations.NEGATIVE,
}

PROTEIN_GROUPS = FileFormat(
    ("proteinGroups.txt",),
    "\t",
    1,
    ((groups.PROTEINS_HEADER,), (groups.PEPTIDES_HEADER,)),
    has_samples=True,
)
ALIGNMENTS = FileFormat(
    tuple(ION_MODE_BY_FILE),
    "\t",
    annotations.HEADER_LINE,
    tuple((header,) for header in annotations.HEADERS.values()),
)
KNOWN_FORMATS = (
    PROTEIN_GROUPS,
    ALIGNMENTS,
    build_node_format(CHEM_PROPS),
    build_node_format(METABOLITE_CLASS),
)
