"""Brute-force reference implementations of the LLM data operators."""

import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def split_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def ngrams(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def shingle_set(words: list[str], width: int) -> set[tuple]:
    return set(ngrams(words, min(width, len(words)))) if words else set()


def is_jaccard_similar(left: set, right: set, percent: int = 80) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    """Return (doc ID, shingle count, connected component ID) for each document."""
    shingles = {
        doc_id: shingle_set(split_on_whitespace(text), width) for doc_id, text in rows
    }
    component = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        if is_jaccard_similar(shingles[left_id], shingles[right_id]):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [(doc_id, len(shingles[doc_id]), component[doc_id]) for doc_id in shingles]


def word_sets_by_line(rows: list[tuple]) -> dict[tuple[int, int], set]:
    """Return the word set of each line, keyed and ordered by (doc ID, line number)."""
    return {
        (doc_id, line_no): set(split_on_whitespace(line))
        for doc_id, text in sorted(rows)
        for line_no, line in enumerate(text.split("\n"))
    }


def duplicate_word_positions(
    rows: list[tuple], n_words: int, width: int, percent: int
) -> set[tuple[int, int]]:
    """Return (doc ID, position) for every word in a near-duplicate of a passage from an earlier document."""
    inverted_index = defaultdict(set)
    positions = set()
    for doc_id, text in sorted(rows):
        passages = list(
            map(
                frozenset,
                ngrams(ngrams(split_on_whitespace(text), width), n_words - width + 1),
            )
        )
        for start, passage in enumerate(passages):
            # Prefix filter: a similar passage must share at least one shingle with any subset of this size.
            prefix = list(passage)[: len(passage) * (100 - percent) // 100 + 1]
            if any(
                is_jaccard_similar(passage, candidate, percent)
                for shingle in prefix
                for candidate in inverted_index[shingle]
            ):
                positions.update((doc_id, pos) for pos in range(start, start + n_words))
        for passage in passages:
            for shingle in passage:
                inverted_index[shingle].add(passage)
    return positions


def leaks(
    text: str | None, items: list[tuple], n_words: int, percent: int
) -> tuple[set[int], list[str]]:
    """Return the contaminated word positions and the IDs of the matching benchmark items."""
    words = split_alphanumeric(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, split_alphanumeric(item)) for item_id, item in items
    ):
        size = min(n_words, -(-len(item) * percent // 100))
        for start, ngram in enumerate(ngrams(words, size) if item else []):
            if ngram in ngrams(item, size):
                hit_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
    return hit_positions, sorted(item_ids)


def remove_duplicate_bytes(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc ID, removed byte ranges, remaining bytes) for each document."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                remaining,
            )
        )
    return results


def phrase_counts(rows: list[tuple], max_words: int) -> Counter:
    """Count n-grams per language in (text, language) rows. The empty n-gram () holds the total word count."""
    counts = Counter()
    for text, lang in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(_ASCII_LOWERCASE_TABLE)
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            phrases = [
                ngram
                for size in range(1, max_words + 1)
                for ngram in ngrams(words, size)
            ] + [()] * len(words)
            counts.update(
                ("und" if lang is None else lang, phrase) for phrase in phrases
            )
    return counts


def collocations(
    rows: list[tuple], max_words: int, min_count: int, limit: int
) -> list[tuple]:
    """Return (language, rank, phrase, frequency, left frequency, right frequency, total words, score) rows."""
    counts = phrase_counts(rows, max_words)
    fragments = set()
    scored_by_lang = defaultdict(list)
    candidates = [
        (lang, words, n)
        for (lang, words), n in counts.items()
        if len(words) > 1 and n >= min_count
    ]
    for lang, words, n in candidates:
        subphrases = (
            ngram for size in range(2, len(words)) for ngram in ngrams(words, size)
        )
        fragments.update(
            (lang, ngram) for ngram in subphrases if 2 * n >= counts[lang, ngram]
        )
    for lang, words, n in (
        candidate for candidate in candidates if candidate[:2] not in fragments
    ):
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        scores = [1_000_000 * n * n // (left * right) for left, right in split_counts]
        scored_by_lang[lang].append(
            (
                " ".join(words),
                n,
                *split_counts[scores.index(min(scores))],
                counts[lang, ()],
                min(scores),
            )
        )
    return [
        (lang, rank, *row)
        for lang, lang_rows in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
                :limit
            ],
            1,
        )
    ]


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return per trie node: min ID, depth, parent's min ID, member/child/leaf counts, bytes saved, terminal ID hash."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    n_leaves, saved_bytes = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not children[node]
            saved_bytes[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    rows = []
    for node, ids in members.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        metrics = (
            len(ids),
            len(children[node]),
            n_leaves[node],
            saved_bytes[node],
            sha256(terminal_ids.encode()).hexdigest(),
        )
        rows.append(
            (ids[0], len(node), members[node[:-1]][0] if node else None, *metrics)
        )
    return rows


def exact_duplicates(rows: list[tuple]) -> list[tuple]:
    """Return (doc ID, retained doc ID, duplicate group size, is retained, digest) for each document."""
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").translate(_ASCII_LOWERCASE_TABLE).encode()].append(
            doc_id
        )
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text).digest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def render_chat_view(
    turns: list[tuple[str, str]], participant: str
) -> tuple[str, list[tuple[int, int]]]:
    """Render (speaker, content) turns with `participant` as the assistant and return the text and loss spans."""
    text, loss_spans = "", []
    for speaker, content in turns:
        name, content = (
            re.sub(r"<(\\*\|im_(start|end)\|>)", r"<\\\1", part)
            for part in (speaker, content)
        )
        user_header = "user name=" + re.sub("[\r\n]", " ", name)
        text += (
            "<|im_start|>"
            + {participant: "assistant", "system": "system"}.get(speaker, user_header)
            + "\n"
        )
        if speaker == participant:
            loss_spans.append((len(text), len(text + content + "<|im_end|>")))
        text += content + "<|im_end|>\n"
    return text, loss_spans
