"""Corpus operators against plain-Python versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from creditlens.llm import wordhash
from creditlens.llm.bagminhash import signatures
from creditlens.llm.components import connected_components
from creditlens.llm.decontamination import RADIUS, Items, drop_leaking_documents, find_leaks, simhashes
from creditlens.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from creditlens.llm.quality import text_statistics
from creditlens.llm.repeats import remove_repeats
from creditlens.llm.token_counts import MatchAutomaton, count_tokens

SCHEMA = "doc_id long, text string, size string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeéß漢") for _ in range(draw.randint(1, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, edited copies, shared passages, odd and empty ones."""
    base, shared = prose(1, 300), prose(2, 60)
    edited = [*base[:100], "changed", *base[101:]]
    rows = ["\n".join(base), " ".join(base), " ".join(edited), " ".join([*prose(3, 80), *shared, *prose(4, 5)]),
            "\t" + "  ".join([*shared[:30], *prose(5, 200)]) + " ", " ".join(shared[40:53]), " ".join(shared[40:52]),
            None, "", " \n ", "one", "one", "a " * 2000, "x y z\nx y z\n\n x", " ".join(prose(6, 20_000)),
            "\x85 \xa0b c", "same words here now", "same words here now"]
    return [(k, text, "kept") for k, text in enumerate(rows)] + [(3, rows[3], "kept"), (None, rows[0], None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def test_words_of_a_sliced_column_match_the_pattern():
    column = pa.array(["skip", " a b\x0bc ", None, "", "é\xa0ü d"]).slice(1)
    assert wordhash.count_words(column).tolist() == [3, 0, 0, 2]
    found = [w for _, w in wordhash.pieces(column, size=1)]
    assert sum(len(w.first) - 1 for w in found) == 4 and len(found) > 1
    assert wordhash.count_words(pa.nulls(2)).tolist() == [0, 0]


def repeats_by_hand(texts: list[tuple], length: int = 13) -> list[tuple]:
    first: dict[tuple, float] = {}
    key = lambda doc: float("inf") if doc is None else doc
    for doc, text, _ in texts:
        w = words(text)
        for k in range(len(w) - length + 1):
            window = tuple(w[k:k + length])
            first[window] = min(first.get(window, float("inf")), key(doc))
    found = []
    for doc, text, _ in texts:
        w = words(text)
        gone = {j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < key(doc)
                for j in range(k, k + length)}
        found.append((str(doc), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(found)


@pytest.mark.parametrize("chunk_bytes", [1 << 10, 4 << 20])
def test_repeats_are_removed_exactly(docs, texts, chunk_bytes):
    rows = remove_repeats(docs, chunk_bytes=chunk_bytes).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(words(r.text))) for r in rows) == \
        repeats_by_hand(texts)
    unchanged = {r.doc_id: r.text for r in rows if r.n_removed == 0}
    assert all(unchanged[k] == text for k, text, _ in texts if k in unchanged)


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeats(empty).collect() == []
    assert near_duplicate_groups(empty).collect() == []
    assert find_leaks(empty, items).collect() == []
    assert drop_leaking_documents(empty, items).collect() == []
    assert text_statistics(empty).collect() == []


def groups_by_hand(texts: list[tuple], threshold: float = 0.8) -> dict:
    bags = {}
    for doc, text, _ in texts:
        w = words(text)
        if doc is not None and w:
            bags[doc] = Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4)))
    group = {doc: doc for doc, *_ in texts if doc is not None}
    for a in bags:
        for b in bags:
            shared = sum((bags[a] & bags[b]).values())
            if shared >= threshold * sum((bags[a] | bags[b]).values()):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_match_all_pairs(docs, texts):
    # Line breaks don't count as words, but copies that differ in them are still equal shingle by shingle.
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    expected = groups_by_hand(texts)
    assert {r.doc_id: r.group_id for r in rows if r.doc_id is not None} == expected
    assert [r.group_id for r in rows if r.doc_id is None] == [0]
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(expected.values()))


def test_a_large_group_of_edited_copies_stays_together(spark):
    base = prose(11, 200)
    rows = [(k, " ".join([*base[:k], f"edit{k}", *base[k + 1:]]), "") for k in range(200)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.group_id for r in found} == {0}


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    element = wordhash.mix(np.arange(80, dtype=np.uint64))
    a, b = draw.integers(0, 12, 80), draw.integers(0, 12, 80)
    owner = np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()])
    found = signatures(owner, np.concatenate([element[a > 0], element[b > 0]]), np.concatenate([a[a > 0], b[b > 0]]),
                       3, 20_000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.015


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(100, 90), (90, 95), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(10, 61)} | {90: 90, 95: 90, 100: 90}


def test_fingerprints_are_bitwise_majorities_and_lookups_find_all_within_the_radius():
    hashes = wordhash.mix(np.arange(50, dtype=np.uint64))
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    for size, found in simhashes(hashes, [1, 6, 33]).items():
        sums = np.stack([bits[k:k + size].sum(axis=0) for k in range(50 - size + 1)])
        powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
        # Within a fingerprint the eight bits of a byte stand in reverse; distances don't depend on it.
        expected = np.where(sums > size // 2, powers, np.uint64(0)).sum(axis=1, dtype=np.uint64)
        assert np.bitwise_count(found).tolist() == np.bitwise_count(expected).tolist()
        assert np.bitwise_count(found[1:] ^ found[:-1]).tolist() == \
            np.bitwise_count(expected[1:] ^ expected[:-1]).tolist()
    items = Items([1], [" ".join(prose(20, 40))], 0.8)
    size, (known, *_) = next(iter(items.index.items()))
    draw = random.Random(1)
    for flips in range(RADIUS + 2):
        mask = sum(1 << b for b in draw.sample(range(64), flips))
        at, _ = items.near(size, known[:1] ^ np.uint64(mask))
        assert (len(at) > 0) == (flips <= RADIUS)


def test_leaks_are_found_in_copies_and_light_edits(spark):
    item = [w.replace("ß", "s") for w in prose(30, 59)]  # its capital form has two letters
    odd = {1: [*prose(31, 50), *item, *prose(32, 9)], 2: [w.upper() + "," for w in item],
           3: [*item[:30], "other", *item[31:]], 4: prose(33, 200), 5: item[:25], 6: ["tiny", "item"]}
    rows = [(k, " ".join(w), "") for k, w in odd.items()] + [(7, None, ""), (8, "", ""), (1, " ".join(odd[1]), "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, ""), (13, "Tiny item!")],
                                  "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.first_word) for r in find_leaks(docs, items).collect())
    assert found == [(1, 10, 50), (1, 10, 50), (2, 10, 0), (3, 10, 0), (6, 13, 0)]
    assert sorted(r.doc_id for r in drop_leaking_documents(docs, items).collect()) == [4, 5, 7, 8]


def test_leaks_are_found_where_edits_shift_the_best_window(spark):
    item = [f"word{k}" for k in range(100)]
    text = ["before"] * 20 + item[:8] + ["two", "more"] + item[8:93] + item[95:] + ["after"] * 20
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word) for r in found] == [(1, 7, 20)]
    assert found[0].similarity == pytest.approx(0.811, abs=0.001)


def test_statistics_match_a_plain_count(docs, texts):
    expected = []
    for doc, text, _ in texts:
        w, seen, copies = words(text), set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                copies += line in seen
                seen.add(line)
        count = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {j for k in range(len(w) - 2) if count[tuple(w[k:k + 3])] > 1 for j in range(k, k + 3)}
        expected.append((str(doc), len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), copies,
                         len(again)))
    rows = text_statistics(docs).collect()
    assert sorted((str(r[0]), *r[1:6]) for r in rows) == sorted(expected)


def test_token_counts_equal_greedy_matching(docs, texts):
    vocabulary = [b"a", b"ab", b"abc", b"bcd", b"cde", b" a", b" ab", b"dea", "é".encode(), "éa漢".encode(), b"eabcx"]
    known = {*vocabulary, *(bytes([b]) for b in range(256))}

    def greedy(data: bytes) -> int:
        n = 0
        while data:
            data = data[max(k for k in range(1, 9) if data[:k] in known):]
            n += 1
        return n

    assert MatchAutomaton(vocabulary).count(np.zeros(0, np.uint8), np.zeros(0, int), np.zeros(0, int)).tolist() == []
    rows = count_tokens(docs, vocabulary).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_tokens) for r in rows) == sorted(
        (str(k), len(words(t)), sum(greedy(b" " + w.encode()) for w in words(t))) for k, t, _ in texts)


def test_long_words_are_counted_like_short_ones(monkeypatch):
    """Made-up words: array steps and the plain loop agree, and ten megabytes without a blank take seconds."""
    draw = np.random.default_rng(3)
    automaton = MatchAutomaton([b"a" * 7, b"ab", b"abab", b"ba", b"bbb", b" a", b"aab"])
    data = draw.choice(np.frombuffer(b"aaab", np.uint8), 3000)
    start = np.arange(0, 3000, 20)
    end = np.minimum(start + draw.integers(0, 400, len(start)), 3000)
    found = []
    for few in (0, 60, 10**6):
        monkeypatch.setattr("creditlens.llm.token_counts.FEW_WORDS", few)
        found.append(automaton.count(data, start, end, b" ").tolist())
    assert found[0] == found[1] == found[2]
    began = time.monotonic()
    size = 10_000_000
    assert automaton.count(np.full(size, ord("a"), np.uint8), np.array([0]), np.array([size])) == [size // 7 + size % 7]
    assert time.monotonic() - began < 60


def test_compression_decides_which_license_a_block_names(monkeypatch):
    """Made-up notices: all templates are ranked by reduction, and without a ranking no license is found."""
    import zstandard

    from creditlens.llm.licenses import NOTICES, Notices, _short_forms, _words
    known = Notices(NOTICES, [])
    blocks = {"Distributed under GPLv3.": "GPL-3.0", "This image is CC-BY-SA 3.0": "CC-BY-SA-3.0", "License: MIT": "MIT", "GPLv3": "GPL-3.0",
              "Use it under the terms of the Mozilla Public License, v. 2.0": "MPL-2.0", "No license here": None}
    for block, name in blocks.items():
        line = f" {' '.join(_words(block))} "
        data, size = f" under{line}".encode(), {}
        for k, notice in NOTICES.items():
            primer = f"{_short_forms(k)} {' '.join(_words(notice))} ".encode()
            primed = zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            size[k] = len(zstandard.ZstdCompressor(level=19, dict_data=primed).compress(data))
        plain = len(zstandard.ZstdCompressor(level=19).compress(data))
        best = [k for k in sorted(size, key=lambda k: (size[k], k)) if size[k] < plain]
        assert known.winners(line)[:3] == best[:3]
        assert known.confirmed(block) == ([name] if name else []), block
    monkeypatch.setattr(known, "ranked", dict.fromkeys(known.ranked, known.plain))
    Notices.confirmed.cache_clear()
    assert not any(known.confirmed(block) for block in blocks)
