"""Token alignment against a plain walk over both tokenizers' bytes, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from creditlens.llm import alignment
from creditlens.llm.alignment import TokenAligner, align_tokens, read_tokenizers, with_link_counts

PARTS = [*"abc .,'\n\t\r  ", "é", "日本", "𐍈", "▁", "<|endoftext|>", "<s>", "\0", "\x1c", "\xa0", "\x85", "don't", " the",
         "hello", "́", "ﬁ", "<0x41>", "123", "!!", "👩‍🚀"]


def walked(aligner: TokenAligner, text: str | None) -> tuple[int, int, str, list[tuple]]:
    """Tokens of both, groups and links, from the whole text at once."""
    if not text:
        return 0, 0, "", []
    a, b = aligner.first.encode(f" {text}", add_special_tokens=False).ids, aligner.second.encode(text)
    ends = []
    for ids, of in ((a, aligner.first_bytes), (b, aligner.second_bytes)):
        if b"".join(of[k] for k in ids) != f" {text}".encode():
            return 0, 0, "", []
        at, own = 0, {}
        for k, token in enumerate(ids):
            own[at := at + len(of[token])] = k + 1
        ends.append(own)
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        m, n = ends[0][end], ends[1][end]
        groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
        links.append((a[m - 1], b[n - 1]))
        i, j = m, n
    return len(a), len(b), ";".join(groups), links


def test_words_align_like_whole_texts(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 50)
    aligner, draw = TokenAligner(read_tokenizers()), random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(2000)] + [None, "", " ", "x" * 3000, "é" * 999]
    assert aligner.by_word
    for k in range(0, len(texts), 100):
        for text, found in zip(texts[k:k + 100], aligner.rows(texts[k:k + 100]), strict=True):
            n_a, n_b, groups, links = walked(aligner, text)
            assert found[:4] == (n_a, n_b, len(links), groups), text
            assert len(found[4]) == 4 * len(links)


def test_links_are_counted_over_all_documents(spark):
    texts = ["the bank of the river", "the bank", None, "", "a▁b", "Überfall 日本𐍈 in der Bank", "the bank", "x" * 2000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(None, "the bank", 2)],
                                 "doc_id long, text string, n_a int").repartition(3)
    files = read_tokenizers()
    found = with_link_counts(align_tokens(docs, files), files).collect()
    aligner = TokenAligner(files)
    links = {k: walked(aligner, t)[3] for k, t in [*enumerate(texts), (None, "the bank")]}
    counts = Counter(pair for own in links.values() for pair in own)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert len(found) == len(links)
    for row in found:
        own = links[row["doc_id"]]
        assert (row["n_links"], row["n_groups"], row["count_sum"]) == (len(own), len(own), sum(counts[p] for p in own))
        assert row["n_best"] == sum(counts[p] == most[p[1]] for p in own)
    assert with_link_counts(align_tokens(docs.limit(0), files), files).isEmpty()


def test_a_worker_forgets_words_that_never_came_again(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 40)
    aligner = TokenAligner(read_tokenizers())
    for k in range(50):
        list(aligner.rows(["the bank of the river", " ".join(f"w{k}x{n}" for n in range(20))]))
        assert len(aligner.words) <= 40
        assert "the" in aligner.words
