"""Small test corpora. All words, insults and conversations are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.builders import frame

# Column names that collide with the operators' intermediate or output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "id",
        "version",
        "key",
        "hash",
        "place",
        "digest",
        "node",
        "found",
        "cut",
        "scored",
        "counted",
        "lines",
    ),
    *(
        "runs",
        "start",
        "end",
        "draw",
        "slot",
        "winner",
        "part",
        "content",
        "speaker",
        "a.b",
        "odd `name`",
    ),
    *(
        "shard",
        "n_bytes",
        "n_tokens",
        "n_words",
        "n_removed",
        "removed",
        "spans",
        "severity",
        "grade",
        "kept",
    ),
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, "doc_id BIGINT, text STRING", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(rows: list, replaced: tuple[str, ...] = ()) -> None:
    """Assert that the conflicting columns are unchanged, except the operator's documented outputs in `replaced`."""
    assert rows and all(
        (row[name] == "mine") != (name in replaced)
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def words(rng: random.Random, count: int, vocab_size: int = 1_000_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(rng: random.Random, count: int, vocab_size: int = 1_000_000) -> str:
    return " ".join(words(rng, count, vocab_size))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    edited_words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(edited_words))
        edited_words[pos : pos + 1] = rng.choice(
            [words(rng, 1), [], [edited_words[pos], *words(rng, 1)]]
        )
    return " ".join(edited_words)


def random_adversarial_text(rng: random.Random, count: int) -> str:
    """Generate text that exercises edge cases in word splitters and tokenizers."""
    alphanumerics = ["the", "Word", "İß", "été", "漢字", "42", "7", "x" * 40]
    symbols = [
        "😀",
        "'s",
        "'ll",
        "'",
        "!",
        "...",
        "_",
        "\x00",
        "\x1c",
        "<|endoftext|>",
        "<|",
        "|>",
    ]
    whitespace = [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x85",
        "\xa0",
        " ",
        "　",
    ]
    return "".join(rng.choices(alphanumerics + symbols + whitespace, k=count))


@cache
def load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def tokenize(text: str | None) -> list[int]:
    return load_tokenizer().encode(text or "", add_special_tokens=False).ids
