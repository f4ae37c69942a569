"""Find collocations: phrases whose parts co-occur far more often than they occur separately."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.llm.phrase_counts import count_phrases
from omicweave.operators.joins import skew_join
from omicweave.session import SHUFFLE_PARTITIONS
from omicweave.sources.scratch import materialize

PERFECT_SCORE = 1_000_000

_PHRASE = ["lang", "phrase"]
_LISTS_PER_MERGE = 16


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases, which have 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A candidate is dropped as a fragment if a longer candidate containing it accounts for at least
    ``fragment_percent`` percent of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50


def find_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return every non-fragment candidate ``phrase`` per ``lang``, with its ``frequency`` and ``score``.

    Each two-way split of a phrase scores ``1_000_000 * frequency**2 // (left_frequency * right_frequency)``, using
    exact arithmetic. The phrase takes the minimum score, with ties going to the first split; ``cut``,
    ``left_frequency`` and ``right_frequency`` describe that split. ``n_corpus_words`` is the language's total word
    count.

    Tokenization follows ``count_phrases``: null text is treated as empty, a null ``lang`` becomes ``und``, duplicate
    rows are all counted, long texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    counts = materialize(count_phrases(docs, config.max_words, config.min_count))
    candidates = counts.filter("n_words > 1")
    splits = _drop_fragments(candidates, config.fragment_percent).selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    )
    parts = counts.filter(f"n_words BETWEEN 1 AND {config.max_words - 1}")
    for frequency_col, n_words_sql in (
        ("left_frequency", "cut"),
        ("right_frequency", "cut - n_words"),
    ):
        part_frequencies = parts.selectExpr(
            "lang", "phrase AS part", f"frequency AS {frequency_col}"
        )
        keyed_splits = splits.selectExpr(
            "*", f"substring_index(phrase, ' ', {n_words_sql}) AS part"
        )
        splits = skew_join(keyed_splits, part_frequencies, ["lang", "part"]).drop(
            "part"
        )

    score = (
        f"CAST(frequency AS DECIMAL(38)) * frequency * {PERFECT_SCORE}"
        " DIV (CAST(left_frequency AS DECIMAL(38)) * right_frequency)"
    )
    min_split_sql = (
        f"min(struct({score} AS score, cut, left_frequency, right_frequency))"
    )
    scored = (
        splits.groupBy(*_PHRASE, "frequency")
        .agg(*named_columns(weakest=min_split_sql))
        .select(*_PHRASE, "frequency", "weakest.*")
    )
    return skew_join(
        scored,
        counts.filter("n_words = 0").selectExpr("lang", "frequency AS n_corpus_words"),
        "lang",
    )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per language, with a one-based ``rank``.

    Rows are ordered by score and frequency descending, then by phrase. To avoid sorting an entire language in one
    task, rows are hashed into buckets, and the per-bucket top rows are repeatedly merged into fewer buckets.
    """
    n_buckets = max(SHUFFLE_PARTITIONS.get(collocations.sparkSession), 1)
    while True:
        rank = "bigint(row_number() OVER (PARTITION BY lang, list ORDER BY score DESC, frequency DESC, phrase))"
        bucketed = collocations.selectExpr(
            "*", f"pmod(xxhash64(phrase), {n_buckets}) AS list"
        )
        ranked = bucketed.selectExpr("* EXCEPT (list)", f"{rank} AS rank").filter(
            f"rank <= {limit}"
        )
        if n_buckets == 1:
            return ranked
        collocations = ranked.drop("rank")
        n_buckets = -(-n_buckets // _LISTS_PER_MERGE)


def _drop_fragments(candidates: DataFrame, percent: int) -> DataFrame:
    max_enclosing_frequency = (
        candidates.filter("n_words > 2")
        .selectExpr(
            "*",
            "split(phrase, ' ') AS words",
            "explode(sequence(2, n_words - 1)) AS size",
        )
        .selectExpr("*", "explode(sequence(1, n_words - size + 1)) AS first")
        .groupBy(
            "lang", *named_columns(phrase="array_join(slice(words, first, size), ' ')")
        )
        .agg(*named_columns(within="max(frequency)"))
    )
    joined = candidates.join(max_enclosing_frequency, _PHRASE, "left")
    return joined.filter(
        f"within IS NULL OR 100 * within < {percent} * frequency"
    ).drop("within")
