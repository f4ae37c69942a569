"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array

from omicweave.llm.documents import (
    KEY,
    NULL_ID_SENTINEL,
    keyed_rows,
    keyed_texts,
    unpack,
)
from omicweave.llm.set_join import SetSimilarityJoin
from omicweave.operators.joins import skew_join
from omicweave.sources.scratch import materialize


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` using an exact set-similarity join.

    Text is split on line feeds. Each line is tokenized into distinct words on ASCII whitespace, with A-Z lowercased.
    A line is removed if its Jaccard similarity with any earlier line, removed or not, is at least ``percent``. Lines
    are ordered by ``doc_id`` (nulls last, ties broken by a hash of the text), then by position in the document.

    Adds ``n_lines``, ``n_removed`` and ``removed``, replacing existing columns with those names. ``removed`` lists
    the zero-based index of each removed ``line`` with the ``source_id`` and ``source_line`` of an earlier match.

    Blank lines are preserved, a null text has zero lines and stays null, and a document with all its lines removed
    becomes an empty string. Duplicate rows get the same result, and empty input returns no rows. Texts may be of any
    length, but each line needs about 40 times its size in worker memory.
    """
    lines = keyed_texts(docs).selectExpr(
        *KEY, r"posexplode_outer(split(text, '\n')) AS (place, text)"
    )
    matches = SetSimilarityJoin(
        shingle_words=1, percent=percent, within_documents=True
    ).later_matches(lines)
    match_struct = expr(
        f"struct(place AS line, nullif(source_id, {NULL_ID_SENTINEL}) AS source_id, source_place AS source_line)"
    )
    removed = materialize(
        matches.groupBy(*KEY).agg(
            sort_array(collect_list(match_struct)).alias("removed")
        )
    )
    annotated_docs = skew_join(keyed_rows(docs), removed, KEY, "left").selectExpr(
        "row",
        "coalesce(removed, array()) AS removed",
        r"split(row.text, '\n') AS lines",
    )
    remaining_expr = "transform(array_except(sequence(0, size(lines) - 1), removed.line), line -> lines[line])"
    return unpack(
        annotated_docs,
        text=rf"IF(size(removed) = 0, row.text, array_join({remaining_expr}, '\n'))",
        n_lines="bigint(coalesce(array_size(lines), 0))",
        n_removed="bigint(size(removed))",
        removed="removed",
    )
