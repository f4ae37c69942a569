import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from omicweave.llm.documents import keyed_texts
from omicweave.llm.token_counts import count_tokens, count_spliced_tokens
from omicweave.llm.tokenizer import Encoder, broadcast_tokenizer
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    random_adversarial_text,
    random_text,
    tokenize,
    load_tokenizer,
    with_conflicting_columns,
)


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    encoder = Encoder(load_tokenizer().to_str())
    for texts in (
        [None],
        *(
            [random_adversarial_text(rng, rng.randrange(25)) for _ in range(2_000)]
            for _ in range(3)
        ),
    ):
        assert encoder.encode(
            pa.array(texts, pa.string())
        ).to_arrow().to_pylist() == list(map(tokenize, texts))


def test_space_runs_are_not_split_when_vocabulary_merges_them():
    spec = json.loads(load_tokenizer().to_str())
    spec["model"]["vocab"]["ĠĠ"] = 50_257
    spec["model"]["merges"].append(["Ġ", "Ġ"])
    texts = ["a  ", "b   c", "d  <|endoftext|>", "  "]
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    encoded = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    assert encoded.to_arrow().to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(50, 40), (97, 1), (300, 64)])
def test_chunked_counts_match_full_text_counts(spark, chunk_chars, overlap_chars):
    rng = random.Random(chunk_chars)
    texts = [random_adversarial_text(rng, rng.randrange(600)) for _ in range(100)]
    texts += [
        unit * 700
        for unit in (
            " ",
            "\n",
            "a",
            "9",
            "漢",
            "😀",
            "'s",
            "!'s",
            " <|endoftext|>",
            "漢字。",
        )
    ]
    result = count_tokens(
        documents(spark, list(enumerate(texts))), None, chunk_chars, overlap_chars
    )
    expected = [
        (doc_id, len(text.encode()), len(tokenize(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result.drop("text"), expected)


def test_overlap_widens_only_for_segments_without_stable_boundary(spark):
    rng = random.Random(1)
    text = f"{random_text(rng, 500)} {'z' * 1_000} {random_text(rng, 500)}"
    segments = count_spliced_tokens(
        keyed_texts(documents(spark, [(1, text)])), broadcast_tokenizer(spark), 200, 60
    )
    segments = segments.orderBy("since").collect()
    assert [
        token for row in segments for token in tokenize(text[row.since : row.until])
    ] == tokenize(text)
    assert all(
        row.n_tokens == len(tokenize(text[row.since : row.until])) for row in segments
    )
    assert (
        1_000
        < sum(row.until - row.since for row in segments if row.overlap > 60)
        < 1_500
    )


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 100_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, f"{long_text}!"),
        (None, long_text),
        (4, "x"),
        (4, "x"),
    ]
    result = count_tokens(with_conflicting_columns(documents(spark, rows))).collect()
    sizes = {
        text: (len((text or "").encode()), len(tokenize(text)))
        for text in {text for _, text in rows}
    }
    assert_rows_equal(
        [(*row[:2], row.n_bytes, row.n_tokens) for row in result],
        [(*row, *sizes[row[1]]) for row in rows],
    )
    assert_columns_preserved(result, replaced=("n_bytes", "n_tokens"))


def test_empty_input(spark):
    assert count_tokens(documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_tokenizer_without_guaranteed_boundaries(spark, name):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), f"{os.environ['TOKENIZER_DIR']}/{name}")
