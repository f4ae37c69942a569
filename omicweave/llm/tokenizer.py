"""Load byte-level BPE tokenizers from ``tokenizers`` files and apply them to Arrow batches."""

import json
import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from omicweave.llm.arrays import Ragged, from_binary, to_binary
from omicweave.llm.words import build_byte_class_table

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_TEXT = 100
# The symbol that represents a space in byte-level vocabularies.
_SPACE_SYMBOL = "Ġ"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The tokenizer must be a byte-level BPE with the standard pre-tokenizer regex and no normalization; otherwise
    splitting a text could change its tokens. Truncation, padding and post-processing are disabled.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    spec = (
        json.loads(file.read_text(encoding="utf-8")) if file.suffix == ".json" else {}
    )
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or spec["normalizer"]
        or spec["model"].get("dropout")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(
        json.dumps(spec | dict.fromkeys(["truncation", "padding", "post_processor"]))
    )


@lru_cache(maxsize=1)
def load_tokenizer(spec: str) -> Tokenizer:
    """Load a tokenizer from its broadcast JSON spec. Parallelism is off by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(spec)


def get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, which encode as a single token wherever they occur in a text."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


class Encoder:
    """Produces the same token IDs as the tokenizer, using a per-task word cache to avoid re-encoding repeated words."""

    def __init__(self, spec: str) -> None:
        self._tokenizer = load_tokenizer(spec)
        self._starts_with_space = _leading_space_mask(spec)
        self._cuts_between, self._cuts_before = _build_safe_split_masks(
            get_added_tokens(self._tokenizer)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text. Null texts have no tokens."""
        word_indices = self._look_up(texts)
        token_ids = self._ids.take(word_indices.values)
        return Ragged(token_ids.values, token_ids.offsets[word_indices.offsets])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        word_indices = self._look_up(texts)
        return word_indices.reduce(np.add, self._ids.sizes[word_indices.values])

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.binary()), Ragged(
            np.empty(0, np.uint32), np.zeros(1, np.int64)
        )

    def _look_up(self, texts: pa.Array) -> Ragged:
        """Split each text into words and return their cache indices, adding any missing words to the cache."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data = from_binary(texts)
        pairs = _byte_pairs(data.values)
        is_split = np.zeros(len(data.values) + 1, bool)
        is_split[: len(pairs)] = self._cuts_before.take(pairs)
        is_split[data.offsets - 1] = False
        is_split[1 : len(pairs) + 1] |= self._cuts_between.take(pairs)
        is_split[data.offsets] = True
        word_offsets = np.flatnonzero(is_split)

        words = to_binary(Ragged(data.values, word_offsets)).dictionary_encode()
        dict_indices = (
            pc.index_in(self._known, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))
        return Ragged(
            cache_indices[words.indices.to_numpy()],
            np.searchsorted(word_offsets, data.offsets),
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode new words and add them to the cache.

        Most words have a leading space and no other spaces. These are concatenated and encoded in batches, then split
        again at the tokens that start with a space.
        """
        data = from_binary(words)
        leading_pairs = np.append(_byte_pairs(data.values), 0)[data.offsets[:-1]]
        n_spaces = data.reduce(np.add, (data.values == ord(" ")).astype(np.int64))
        is_batchable = self._cuts_before[leading_pairs] & (n_spaces == 1)
        batched = data.take(np.flatnonzero(is_batchable))
        ids = self._ask(
            Ragged(
                batched.values,
                np.append(batched.offsets[:-1:_WORDS_PER_TEXT], batched.offsets[-1]),
            )
        ).values
        ids_by_word = Ragged(
            ids, np.append(np.flatnonzero(self._starts_with_space[ids]), len(ids))
        )
        new_ids = self._ask(data.take(np.flatnonzero(~is_batchable))).followed_by(
            ids_by_word
        )
        order = (
            np.where(
                is_batchable,
                np.sum(~is_batchable) + np.cumsum(is_batchable),
                np.cumsum(~is_batchable),
            )
            - 1
        )
        self._known, self._ids = pa.concat_arrays(
            [self._known, words]
        ), self._ids.followed_by(new_ids.take(order))

    def _ask(self, texts: Ragged) -> Ragged:
        ids, sizes = [], []
        for text in to_binary(texts).to_numpy(zero_copy_only=False):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace")], add_special_tokens=False
            )
            ids += encoding.ids
            sizes.append(len(encoding))
        return Ragged.of_sizes(np.array(ids, np.uint32), np.array(sizes, np.int64))


@lru_cache(maxsize=1)
def _leading_space_mask(spec: str) -> np.ndarray:
    """Return a mask, indexed by token ID, of the tokens that start with a space."""
    vocab = load_tokenizer(spec).get_vocab()
    mask = np.zeros(max(vocab.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocab.items()
            if token.startswith(_SPACE_SYMBOL)
        ]
    ] = True
    return mask


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_safe_split_masks(added_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks indexed by byte pair: whether it is safe to split between the two bytes, and before them.

    A pre-tokenizer match never continues from a letter to a non-letter or from a visible character to whitespace,
    and a space before a visible character always starts a new match. Added tokens must never be split.
    """
    letter, ascii_non_letter, visible, whitespace, visible_lead_byte = (
        np.frombuffer(build_byte_class_table(pattern), bool)
        # Non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
        for pattern in (
            rb"[A-Za-z]",
            rb"[^A-Za-z\x80-\xFF]",
            rb"[!-~]",
            rb"[ \t-\r]",
            rb"[!-~\xC3-\xE0\xE4-\xF4]",
        )
    )
    split_between = np.outer(letter, ascii_non_letter) | np.outer(visible, whitespace)
    split_before = np.outer(np.arange(256) == ord(" "), visible_lead_byte)
    for token_bytes in map(str.encode, added_tokens):
        split_before[:, token_bytes[0]] = False
        if b" " in token_bytes:
            split_before[:] = False
        for pair in pairwise(token_bytes):
            split_between[pair] = False
    return split_between.ravel(), split_before.ravel()
