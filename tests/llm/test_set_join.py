import random

import numpy as np
import pyarrow as pa

from omicweave.llm.rarity import Rarity, rarity_class
from omicweave.llm.set_join import TILE_POSTINGS, SetSimilarityJoin
from omicweave.llm.words import hash_shingles
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.corpora import random_text


def test_matches_only_probe_records_against_all_other_documents(spark, configure):
    configure(TILE_POSTINGS.key, 20)
    rng = random.Random(0)
    texts = {(n // 4, 0, n % 4): random_text(rng, 14, 16) for n in range(600)}
    texts |= {(doc_id, 0, 4): texts[doc_id, 0, 0] for doc_id in range(150)}
    records = frame(
        spark,
        "id BIGINT, version BIGINT, place INT, text STRING",
        [(*key, texts[key]) for key in texts],
    )
    result = (
        SetSimilarityJoin(1, 80, within_documents=False)
        .later_matches(records, records.filter("place > 2"))
        .collect()
    )

    token_sets = {key: set(text.split()) for key, text in texts.items()}
    expected_pairs = {
        (a, b)
        for a in token_sets
        for b in token_sets
        if a[2] > 2
        and b[0] < a[0]
        and brute_force.is_jaccard_similar(token_sets[a], token_sets[b])
    }
    assert sorted(row[:3] for row in result) == sorted(
        {probe for probe, _ in expected_pairs}
    )
    assert {(row[:3], row[3:]) for row in result} <= expected_pairs


def test_token_frequency_is_never_underestimated_and_usually_accurate(spark):
    texts = spark.range(0, 3_000, 1, 5).selectExpr(
        "repeat('w' || id || ' ', int(id % 50 + 1)) || 'the' AS text"
    )
    tokens = hash_shingles(
        pa.array(["the", *(f"w{n}" for n in range(3_000))]), 1
    ).values
    estimated = Rarity.of(texts, 1).classes(tokens)
    expected = rarity_class(np.append(3_000, np.arange(3_000) % 50 + 1))
    assert (estimated >= expected).all() and np.mean(estimated == expected) > 0.6
