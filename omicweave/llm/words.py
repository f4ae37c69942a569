"""Vectorized tokenization, shingling and 64-bit hashing of Arrow text batches, without a Python object per word."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from omicweave.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    find_covered_ranges,
    from_binary,
    mix64,
    slice_by_weight,
    concat_ranges,
)

SPAN_REMOVAL_SCHEMA = (
    "text STRING, n_words BIGINT, n_cut BIGINT, start ARRAY<BIGINT>, end ARRAY<BIGINT>"
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD_BYTES = 32


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """Tokenized texts, with words stored as byte ranges into ``data``, the concatenated texts with A-Z lowercased.

    Words are indexed across all texts; text ``i`` spans word indices ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    texts: pa.Array
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Tokenize ``texts`` into maximal runs of ``word_bytes``. Null texts produce no words."""
        padded = from_binary(
            pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " ")
        )
        data = padded.values.tobytes().lower() + b" " * 8
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            texts,
            data,
            starts,
            ends,
            padded.offsets[:-1] + 1,
            np.searchsorted(starts, padded.offsets),
        )

    def hashes(self, max_bytes: int | None = None) -> Ragged:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        lengths = self.ends - self.starts
        if max_bytes:
            lengths = np.minimum(lengths, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = (
            mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[long_words] - offset
            block = (
                uint64_view[self.starts[long_words] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[long_words] = mix64(hashes[long_words] ^ block)
            long_words = long_words[remaining > 8]
        for word_index, start in zip(
            long_words.tolist(), self.starts[long_words].tolist()
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[word_index]]
            )
        return Ragged(hashes, self.offsets)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the lowercased text of each word span. Spans must be non-empty."""
        byte_ranges = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return _as_string_array([self.data[start:end] for start, end in byte_ranges])

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, object]:
        """Remove word spans, indexed relative to their rows, and return the ``SPAN_REMOVAL_SCHEMA`` columns.

        Overlapping or adjacent spans are merged. The separators around a span are preserved, and ``text`` is null
        for rows where nothing was removed.
        """
        starts, ends = find_covered_ranges((rows << 32) + starts, (rows << 32) + ends)
        rows = starts >> 32
        starts = starts - (rows << 32)
        ends = ends - (rows << 32)
        spans = Ragged.of_owners(starts, rows, len(self.texts))
        word_offsets = self.offsets[rows]
        byte_ranges = (
            np.stack(
                [self.starts[word_offsets + starts], self.ends[word_offsets + ends - 1]]
            )
            - self.text_starts[rows]
        )
        cleaned_texts = [None] * len(self.texts)
        for row in np.flatnonzero(spans.sizes).tolist():
            text = self.texts[row].as_buffer().to_pybytes()
            keep_bounds = [
                0,
                *byte_ranges.T[spans.offsets[row] : spans.offsets[row + 1]]
                .ravel()
                .tolist(),
                len(text),
            ]
            cleaned_texts[row] = b"".join(
                text[start:end]
                for start, end in zip(keep_bounds[0::2], keep_bounds[1::2])
            )
        return {
            "text": _as_string_array(cleaned_texts),
            "n_words": np.diff(self.offsets),
            "n_cut": spans.reduce(np.add, ends - starts),
            "start": spans.to_arrow(),
            "end": Ragged(ends, spans.offsets).to_arrow(),
        }


def span_removal_exprs(struct_col: str) -> dict[str, str]:
    """Build SQL for a ``row``'s remaining ``text``, ``n_words`` and ``spans`` from a ``SPAN_REMOVAL_SCHEMA`` struct."""
    return {
        "text": f"coalesce({struct_col}.text, row.text)",
        "n_words": f"{struct_col}.n_words",
        "spans": f"CAST(arrays_zip({struct_col}.start, {struct_col}.end) AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>)",
    }


def hash_shingles(texts: pa.Array, shingle_size: int) -> Ragged:
    """Hash every window of ``shingle_size`` words, in order. A shorter text with any words yields one shingle."""
    word_hashes = Words.of(texts).hashes()
    if shingle_size == 1:
        return word_hashes
    rolling_hashes = word_hashes.values
    n_words = word_hashes.sizes
    for step in range(1, shingle_size):
        rolling_hashes = (
            rolling_hashes ^ rolling_hashes >> np.uint64(32)
        ) * GOLDEN_RATIO_64
        rolling_hashes[:-step] += word_hashes.values[step:]
    short_rows = np.flatnonzero((n_words > 0) & (n_words < shingle_size))
    short_hashes = word_hashes.take(short_rows)
    rolling_hashes[word_hashes.offsets[short_rows]] = short_hashes.reduce(
        np.add,
        mix64(
            short_hashes.values + concat_ranges(0, short_hashes.sizes).view(np.uint64)
        ),
    )
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return Ragged.of_sizes(
        mix64(rolling_hashes[concat_ranges(word_hashes.offsets[:-1], n_shingles)]),
        n_shingles,
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text`` each, excluding the slice's last row.

    Python workers are reused across tasks, so unused Arrow memory is released after each input batch.
    """
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        for row_slice in slice_by_weight(sizes, max_bytes):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def _as_string_array(values: list[bytes | None]) -> pa.Array:
    """Convert bytes to a string array without UTF-8 validation, matching Spark's behaviour."""
    return pa.array(values, pa.binary()).view(pa.string())
