"""Exact token counts, with large documents distributed across tasks as overlapping chunks.

A large text is split into overlapping chunks, which are encoded independently with offsets. Adjacent chunks are
spliced at a stable boundary in their overlap: a position where both start a pre-tokenizer word, that follows a
non-whitespace character, and that is at least a margin away from both chunk edges. The pre-tokenizer regex has no
lookbehind and its lookahead is shorter than the margin, so chunking cannot affect such a position, and BPE merges
never cross words. The full text therefore has the left chunk's tokens before the boundary and the right chunk's
tokens after it.

If adjacent chunks have no stable boundary, the segment between the nearest splice points is retried with a larger
overlap. In the worst case it is encoded as a single chunk.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Encoding

from omicweave.functions.expressions import named_columns
from omicweave.llm.documents import KEY, DOC_KEY_SCHEMA, keyed_rows, keyed_texts, unpack
from omicweave.llm.tasks import with_kernel_column
from omicweave.llm.tokenizer import (
    Encoder,
    get_added_tokens,
    load_tokenizer,
    broadcast_tokenizer,
)
from omicweave.llm.words import split_text_batches
from omicweave.operators.joins import materialize_join_side, skew_join
from omicweave.operators.kernels import Batches, KernelResults, columns, map_batches
from omicweave.sources.scratch import materialize_observed

_OVERLAP_GROWTH_FACTOR = 8
_PATTERN_LOOKAHEAD = 4
_CHUNK_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, origin BIGINT, start BIGINT, is_last BOOLEAN, text STRING"
)
_ENCODED_SCHEMA = f"{DOC_KEY_SCHEMA}, origin BIGINT, start BIGINT, head MAP<BIGINT, BIGINT>, tail MAP<BIGINT, BIGINT>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to every row. Token counts exactly match tokenizing the full text.

    No special tokens are added, and those already in the text count as one token each. Null and empty texts count as 0.
    All rows are returned, including duplicates and regardless of ID. Existing columns with the same names are
    overwritten, and empty input returns no rows. Long texts are chunked and spliced; ``chunk_chars`` and
    ``overlap_chars`` never affect the counts.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps must hold a character or more")
    spec = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    is_large = f"coalesce(octet_length(text), 0) > {chunk_chars + overlap_chars}"
    large_docs = docs.filter(is_large)
    small_docs = docs.filter(f"NOT {is_large}").selectExpr("struct(*) AS row")

    unchunked = with_kernel_column(
        small_docs,
        "counted",
        partial(_count_unchunked, spec),
        "n_tokens BIGINT",
        text="string(row.text)",
    )
    totals = (
        count_spliced_tokens(keyed_texts(large_docs), spec, chunk_chars, overlap_chars)
        .groupBy(*KEY)
        .sum("n_tokens")
    )
    spliced = skew_join(
        keyed_rows(large_docs),
        materialize_join_side(totals.toDF(*KEY, "n_tokens")),
        KEY,
    )
    counts = unchunked.select("row", "counted.n_tokens").unionByName(
        spliced.select("row", "n_tokens")
    )
    return unpack(
        counts,
        n_bytes="bigint(coalesce(octet_length(row.text), 0))",
        n_tokens="n_tokens",
    )


def count_spliced_tokens(
    texts: DataFrame, spec: Broadcast, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return ``n_tokens`` for each segment ``[since, until)`` between splice points, with the ``overlap`` used."""
    pending = texts.selectExpr(*KEY, "0L AS origin", "text")
    completed = []
    while True:
        split_kernel = partial(
            _split_into_chunks, max(chunk_chars, overlap_chars), overlap_chars
        )
        # The shuffle that deduplicates chunks from duplicate rows also distributes each document across tasks.
        chunks = map_batches(pending, split_kernel, _CHUNK_SCHEMA).distinct()
        encoded = map_batches(
            chunks, partial(_encode_chunks, spec, overlap_chars), _ENCODED_SCHEMA
        )
        segments, metrics = materialize_observed(
            _splice_chunks(encoded), n_failed="count_if(n_tokens IS NULL)"
        )
        completed.append(
            segments.filter("n_tokens IS NOT NULL").selectExpr(
                "*", f"{overlap_chars}L AS overlap"
            )
        )
        if not metrics["n_failed"]:
            return reduce(DataFrame.unionByName, completed)
        failed = materialize_join_side(segments.filter("n_tokens IS NULL"))
        pending = skew_join(texts, failed, KEY).selectExpr(
            *KEY,
            "since AS origin",
            "substring(make_valid_utf8(text), int(since + 1), int(until - since)) AS text",
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR


def _splice_chunks(encoded: DataFrame) -> DataFrame:
    """Count the tokens between splice points. Multi-chunk segments get null, as each chunk lacks a splice point."""
    over_clause = "OVER (PARTITION BY id, version, origin ORDER BY start)"
    spliced = encoded.selectExpr(
        "*",
        f"array_min(array_intersect(map_keys(head), map_keys(coalesce(lag(tail) {over_clause}, head)))) AS since",
        f"array_min(array_intersect(map_keys(tail), map_keys(coalesce(lead(head) {over_clause}, tail)))) AS until",
    ).selectExpr(
        *KEY,
        f"max(since) {over_clause} AS opened",
        "until",
        "tail[until] - head[since] AS n_tokens",
    )
    return spliced.groupBy(*KEY, *named_columns(since="opened")).agg(
        *named_columns(until="max(until)", n_tokens="sum(n_tokens)")
    )


def _count_unchunked(spec: Broadcast, batches: Batches) -> KernelResults:
    encoder = Encoder(spec.value)
    for batch in split_text_batches(batches):
        yield {"n_tokens": encoder.count(batch["text"])}


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, batches: Batches
) -> KernelResults:
    for batch in split_text_batches(batches):
        chunks = []
        for row, (origin, content) in enumerate(
            zip(batch["origin"].to_pylist(), batch["text"].cast(pa.binary()))
        ):
            text = content.as_py().decode(errors="replace")
            for start in range(0, max(len(text) - overlap_chars, 1), chunk_chars):
                end = start + chunk_chars + overlap_chars
                chunks.append((row, origin + start, end >= len(text), text[start:end]))
        rows, starts, is_last, texts = map(list, zip(*chunks))
        passthrough = batch.drop_columns("text").take(rows)
        yield columns(passthrough) | {
            "start": starts,
            "is_last": is_last,
            "text": texts,
        }


def _encode_chunks(
    spec: Broadcast, overlap_chars: int, batches: Batches
) -> KernelResults:
    """Encode each chunk and map the stable boundaries in its head and tail overlaps to their token offsets."""
    for batch in split_text_batches(batches):
        tokenizer = load_tokenizer(spec.value)
        heads = []
        tails = []
        margin = _PATTERN_LOOKAHEAD + max(
            map(len, get_added_tokens(tokenizer)), default=0
        )
        for chunk in batch.to_pylist():
            text, start = chunk["text"], chunk["start"]
            encoding = tokenizer.encode(text, add_special_tokens=False)
            char_offsets, token_offsets = _word_starts(encoding)
            stable_boundaries = []
            for overlap_start in (0, len(text) - overlap_chars):
                in_range = (char_offsets >= overlap_start + margin) & (
                    char_offsets <= overlap_start + overlap_chars - margin
                )
                candidates = zip(
                    char_offsets[in_range].tolist(), token_offsets[in_range].tolist()
                )
                stable_boundaries.append(
                    [
                        (start + pos, n)
                        for pos, n in candidates
                        if not text[pos - 1].isspace()
                    ]
                )
            heads.append(
                [(start, 0)] if start == chunk["origin"] else stable_boundaries[0]
            )
            tails.append(
                [(start + len(text), len(encoding))]
                if chunk["is_last"]
                else stable_boundaries[1]
            )
        yield columns(batch) | {"head": heads, "tail": tails}


def _word_starts(encoding: Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Return the character offset and token offset at which each pre-tokenizer word starts."""
    token_offsets = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
    return (
        np.array([start for start, _ in encoding.offsets], np.int64)[token_offsets],
        token_offsets,
    )
