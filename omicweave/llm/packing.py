"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al., JACM 2006).

The algorithm is online and sequential, so documents are randomly distributed across partitions of bounded size,
called lanes. Each lane is packed as a stream by its own task, which keeps only the open sequences in memory.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from omicweave.functions.expressions import named_columns
from omicweave.llm.arrays import Ragged, mix64, concat_ranges, as_signed, to_binary
from omicweave.llm.tokenizer import Encoder, load_tokenizer, broadcast_tokenizer
from omicweave.llm.words import split_text_batches
from omicweave.operators.kernels import Batches, KernelResults, map_batches

_PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, ids BINARY, doc_tokens BIGINT"
_SEQUENCES_PER_LANE = 1 << 32
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class SumOfSquaresPacker:
    """Online bin packer that places each piece to minimize the sum of squared open-sequence counts per fill level."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)
        # Marginal cost of adding or removing one sequence at each fill level. Empty and full sequences are excluded.
        self._cost_of_arriving = np.append(np.ones(length), 0)
        self._cost_of_leaving = np.append(0, np.full(length, np.inf))

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece, and return its sequence if it is now full. Ties go to the highest fill level."""
        size = len(piece.ids)
        max_level = self._length - size
        level = max_level - int(
            (self._cost_of_leaving[: max_level + 1] + self._cost_of_arriving[size:])[
                ::-1
            ].argmin()
        )
        sequence = self._open[level].pop() if level else []
        sequence.append(piece)
        if level:
            self._recount(level)
        if level == max_level:
            return sequence
        self._open[level + size].append(sequence)
        self._recount(level + size)
        return None

    def close(self, max_padding: int) -> Iterator[list[Piece]]:
        """Flush the open sequences, filling gaps larger than ``max_padding`` with tokens from the emptiest ones."""
        pending = deque(
            sequence for level in sorted(self._open) for sequence in self._open[level]
        )
        while pending:
            sequence = pending.pop()
            gap = self._length - sum(len(piece.ids) for piece in sequence)
            while gap > max_padding and pending:
                piece = pending[0].pop()
                if len(piece.ids) > gap:
                    pending[0].append(
                        piece._replace(start=piece.start + gap, ids=piece.ids[gap:])
                    )
                elif not pending[0]:
                    pending.popleft()
                sequence.append(piece._replace(ids=piece.ids[:gap]))
                gap -= len(sequence[-1].ids)
            yield sequence

    def _recount(self, level: int) -> None:
        count = len(self._open[level])
        self._cost_of_arriving[level] = 2 * count + 1
        self._cost_of_leaving[level] = 1 - 2 * count if count else np.inf


def pack_stream(
    pieces: Iterable[Piece], length: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Pack the pieces of one lane, yielding each sequence as soon as it is complete."""
    packer = SumOfSquaresPacker(length)
    yield from filter(None, map(packer.place, pieces))
    yield from packer.close(max_padding)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    length: int = 2048,
    tokenizer_path: str | None = None,
    max_padding: int = 7,
    lane_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the token ids into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``ids`` (little-endian uint32), ``doc_tokens``,
    ``length``, ``sequence_id`` and ``offset`` in the sequence. Every token belongs to exactly one piece.

    Documents are split at multiples of ``length``. They are split further only to fill sequences that would need more
    than ``max_padding`` padding tokens at the end of a lane; set ``max_padding=length`` to disable this. Each lane
    receives about ``lane_bytes`` of text. A null or empty text produces only ``end_id``. Every row is packed,
    regardless of its id and including duplicates. Other columns are ignored, and empty input returns no rows.
    """
    if length < 1 or max_padding < 0 or not 0 <= end_id < 2**32:
        raise ValueError(
            "length must be positive, max_padding not negative, and end_id an unsigned 32-bit number"
        )
    tokenizer_spec = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    token_dtype = np.min_scalar_type(
        max(end_id, *load_tokenizer(tokenizer_spec.value).get_vocab().values())
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "xxhash64(doc_id, text) AS draw",
    )
    (n_bytes,) = texts.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 16L), 0)"
    ).first()

    pieces = map_batches(
        texts,
        partial(_split_into_pieces, tokenizer_spec, end_id, length, token_dtype),
        f"{_PIECE_SCHEMA}, draw BIGINT",
    )
    n_lanes = 1 + n_bytes // lane_bytes
    lanes = pieces.selectExpr(
        "*", f"int(pmod(draw, {n_lanes})) AS lane"
    ).repartitionById(n_lanes, "lane")
    sorted_pieces = lanes.sortWithinPartitions("lane", "draw").select(
        *Piece._fields, "lane"
    )
    schema = f"{_PIECE_SCHEMA}, length BIGINT, sequence_id BIGINT, offset BIGINT"
    return map_batches(
        sorted_pieces, partial(_pack_lanes, length, max_padding, token_dtype), schema
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``length``, ``n_tokens`` and the piece ``offsets``."""
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return pieces.groupBy("sequence_id").agg(
        *named_columns(
            ids=f"rpad(listagg(ids) WITHIN GROUP (ORDER BY offset), {4 * length}, X'{pad_hex}')",
            n_tokens="sum(length)",
            offsets="sort_array(collect_list(offset))",
        )
    )


def _split_into_pieces(
    tokenizer_spec: Broadcast,
    end_id: int,
    length: int,
    token_dtype: np.dtype,
    batches: Batches,
) -> KernelResults:
    """Tokenize and split texts into pieces, each with a pseudorandom key ``draw`` that is independent of row order.

    Duplicate rows are salted with their occurrence index times a per-partition stride, so they get their own keys.
    """
    encoder = Encoder(tokenizer_spec.value)
    hash_counts = Counter()
    stride = mix64(np.array([TaskContext.get().partitionId() + 1], np.uint64))
    for batch in split_text_batches(batches):
        occurrence_indices = []
        for row_hash in batch["draw"].to_pylist():
            occurrence_indices.append(hash_counts[row_hash])
            hash_counts[row_hash] += 1
        salted_hashes = mix64(
            batch["draw"].to_numpy().view(np.uint64)
            + np.array(occurrence_indices, np.uint64) * stride
        )

        encoded = encoder.encode(batch["text"])
        ids = np.insert(encoded.values.astype(token_dtype), encoded.offsets[1:], end_id)
        doc_tokens = encoded.sizes + 1
        n_pieces = -(-doc_tokens // length)
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = concat_ranges(0, n_pieces) * length
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "ids": to_binary(
                Ragged.of_sizes(
                    ids, np.minimum(doc_tokens[row_indices] - starts, length)
                )
            ),
            "doc_tokens": doc_tokens[row_indices],
            "draw": as_signed(
                mix64(salted_hashes[row_indices] + starts.view(np.uint64))
            ),
        }


def _pack_lanes(
    length: int, max_padding: int, token_dtype: np.dtype, batches: Batches
) -> KernelResults:
    chunk_size = 1 + _TOKENS_PER_BATCH // length
    rows = (
        row
        for batch in batches
        for i in range(0, len(batch), chunk_size)
        for row in batch[i : i + chunk_size].to_pylist()
    )
    for lane, lane_rows in groupby(rows, itemgetter("lane")):
        pieces = (
            Piece(
                r["doc_id"],
                r["start"],
                np.frombuffer(r["ids"], token_dtype),
                r["doc_tokens"],
            )
            for r in lane_rows
        )
        sequences = enumerate(
            pack_stream(pieces, length, max_padding), lane * _SEQUENCES_PER_LANE
        )
        while chunk := list(islice(sequences, chunk_size)):
            yield _piece_columns(chunk)


def _piece_columns(sequences: list[tuple[int, list[Piece]]]) -> dict[str, list]:
    rows = [
        (
            *piece._replace(ids=piece.ids.astype("<u4").tobytes()),
            len(piece.ids),
            sequence_id,
            offset,
        )
        for sequence_id, pieces in sequences
        for piece, offset in zip(
            pieces, accumulate((len(piece.ids) for piece in pieces), initial=0)
        )
    ]
    return dict(
        zip([*Piece._fields, "length", "sequence_id", "offset"], map(list, zip(*rows)))
    )
