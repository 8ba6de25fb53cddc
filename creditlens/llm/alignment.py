"""Align the tokens of two tokenizers over the same text, byte for byte.

One tokenizer is byte-level, the other has pieces with byte fallback.  The bytes that
the tokens stand for have to give back the text, and so tell where each of them
ends, also inside a character.  Places where a token of both ends cut the text into groups.

Both tokenizers treat the words of a text separately, so each different word is
aligned once for the texts at hand, and frequent ones are remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import checkpointed, ship_package

#: A space between two other characters: neither tokenizer has a token across it.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Words that are aligned at once, words that a worker remembers, and the longest that it remembers.
TOGETHER, REMEMBERED, LONGEST = 150, 300_000, 100
#: Characters of text whose results are sent on at once.
SENT_CHARS = 2 << 20
BLANK = "▁"


class Tokenizers(NamedTuple):
    """The files of both tokenizers, read where the job starts and shipped to its tasks."""
    byte_level: str
    pieces: bytes


def read_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> Tokenizers:
    """Read a ``tokenizers`` file and a ``sentencepiece`` model; by default two in ``TOKENIZER_DIR``."""
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Tokenizers(text, file.read())


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class TokenAligner:
    """Aligns texts; ``words`` remembers what became of the words so far."""

    def __init__(self, files: Tokenizers):
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(files.byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        characters = byte_characters()
        tokens = [self.first.id_to_token(k) or "" for k in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(characters[c] for c in t) if all(c in characters for c in t) else t.encode() for t in tokens]
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace(BLANK, " ").encode()
                             for k, p in enumerate(pieces)]
        self.first_lengths, self.second_lengths = (np.array([len(b) for b in t]) for t in (self.first_bytes, self.second_bytes))
        #: Ids as text: of the first with a comma, the same with the mark after its last token in a group, then the second's.
        self.names = [f"{k}{end}" for n, ends in ((len(tokens), ",|"), (len(pieces), ",;")) for end in ends for k in range(n)]
        settings = json.loads(files.byte_level)
        split = settings.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not settings.get("normalizer")
                        and not any(BLANK in p.lstrip(BLANK) for p in pieces))
        self.words: dict[str, tuple | None] = {}
        self.frequent: set[str] = set()

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends of both tokenizers' tokens, in bytes of the text with a space before it.

        None if the tokens of either don't give back these bytes.
        """
        data = f" {text}".encode()
        a = self.first.encode(f" {text}", add_special_tokens=False).ids
        b = self.second.encode(text)
        if (b"".join(map(self.first_bytes.__getitem__, a)) != data
                or b"".join(map(self.second_bytes.__getitem__, b)) != data):
            return None
        a, b = np.array(a), np.array(b)
        return a, np.cumsum(self.first_lengths[a]), b, np.cumsum(self.second_lengths[b])

    def align(self, words: list[str]) -> list[tuple | None]:
        """For each word: both numbers of tokens (the first's times 2^32), groups as text, and links.

        The words are encoded as one text with spaces between them, and a space
        before each counts to it.  None for words whose tokens don't give back their bytes.
        """
        found = self.tokens(" ".join(words))
        if found is None:
            return [None] if len(words) == 1 else [r for w in words for r in self.align([w])]
        a, a_ends, b, b_ends = found
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_last, b_last = a_ends == cuts[a_group], b_ends == cuts[b_group]
        n_first, n_second = len(self.first_bytes), len(self.second_bytes)
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        names = np.concatenate([a + n_first * a_last, b + n_second * b_last + 2 * n_first])[order].tolist()
        names = list(map(self.names.__getitem__, names))
        links = (a[a_last] * n_second + b[b_last]).astype(np.uint32 if self._small() else np.uint64)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        of_a, of_b, of_cuts = (np.append(0, np.searchsorted(x, ends, "right")) for x in (a_ends, b_ends, cuts))
        numbers, data = (np.diff(of_a) << 32 | np.diff(of_b)).tolist(), links.tobytes()
        return [(n, "".join(names[i:j]), data[p:q]) for n, (i, j), (p, q) in zip(
            numbers, pairwise((of_a + of_b).tolist()), pairwise((of_cuts * links.itemsize).tolist()), strict=True)]

    def _small(self) -> bool:
        return len(self.first_bytes) * len(self.second_bytes) <= 1 << 32

    def results(self, words: Counter[str]) -> dict[str, tuple | None]:
        """Results of all ``words``, aligning those that are new.

        When too many are remembered, those that never came again are forgotten.
        """
        known = {w: self.words[w] for w in words if w in self.words}
        self.frequent.update(known)
        new = [w for w in words if w not in known]
        alone = {w for w in new if len(w) > LONGEST or not w or w[0].isspace() or w[-1].isspace()}
        short = [w for w in new if w not in alone]
        for k in range(0, len(short), TOGETHER):
            part = short[k:k + TOGETHER]
            known.update(zip(part, self.align(part), strict=True))
        if len(self.words) + len(short) > REMEMBERED:
            if len(self.frequent) > REMEMBERED // 2:
                self.frequent = set()
            self.words = {w: self.words[w] for w in self.frequent}
        self.words.update((w, known[w]) for w in short)
        self.frequent.update(w for w in short if words[w] > 1)
        known.update((w, self.align([w])[0]) for w in alone)
        return known

    def rows(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text: tokens of the first and the second, number of groups, groups as text, links."""
        cut = [(BETWEEN_WORDS.split(t) if self.by_word else [t]) if t else [] for t in texts]
        known = self.results(Counter(chain.from_iterable(cut)))
        width = 4 if self._small() else 8
        for words in cut:
            found = list(map(known.__getitem__, words))
            if not found or None in found:
                yield 0, 0, 0, "", b""
                continue
            n, groups, links = zip(*found, strict=True)
            n, links = sum(n), b"".join(links)
            yield n >> 32, n & 0xFFFFFFFF, len(links) // width, "".join(groups)[:-1], links


@lru_cache(maxsize=1)
def _aligner(files: Tokenizers) -> TokenAligner:
    """The worker's aligner, kept from one task to the next."""
    return TokenAligner(files)


def _slices(lengths: list[int | None]) -> Iterator[slice]:
    """Parts of a batch by the lengths of its texts."""
    start = size = 0
    for k, length in enumerate(lengths):
        size += length or 0
        if size >= SENT_CHARS:
            yield slice(start, k + 1)
            start, size = k + 1, 0
    if start < len(lengths):
        yield slice(start, len(lengths))


def align_tokens(docs: DataFrame, files: Tokenizers, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how the tokens of both tokenizers go together.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups.  ``groups``
    holds their ids: ``a1,a2|b1;a3|b2,b3`` are two groups.  ``links`` packs the
    pairs of tokens that end together, for ``with_link_counts``.

    The text is read with one space before it; strings of special tokens are
    plain text.  Null and empty texts, and those that either tokenizer doesn't
    give back byte for byte, have no tokens: zeros and empty columns.  Rows with
    equal or null ids are separate documents; other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(shared.value)
        for batch in batches:
            texts = batch.column(1)
            for part in _slices(pc.utf8_length(texts).to_pylist()):
                columns = zip(*aligner.rows(texts[part].to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))], names)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [id_col, "n_a", "n_b", "n_groups", "groups", "links"]
    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("__text")).mapInArrow(
        align, f"`{id_col}` long, n_a long, n_b long, n_groups long, groups string, links binary")


def with_link_counts(aligned: DataFrame, files: Tokenizers) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    A pair of ids counts as often as all documents link it.  ``count_sum`` adds
    these counts over a document's links; ``n_best`` counts the links whose pair
    is the most frequent one of its second id, ties included.

    The table of pairs goes to every task.  Its size depends on the vocabularies
    alone: of two tokens that end together, the shorter one is the end of the
    longer one, so there are at most a few pairs per token and byte of it.
    """
    aligned = checkpointed(aligned)
    others = [c for c in aligned.columns if c != "links"]
    second = TokenAligner(files)
    kind, n_second = np.uint32 if second._small() else np.uint64, len(second.second_bytes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], ["pair", "n"])

    table = (aligned.select("links").mapInArrow(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs, counts = (table.column(k).to_numpy() for k in (0, 1))
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    most = np.zeros(n_second, np.int64)
    np.maximum.at(most, pairs % n_second, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == most[pairs % n_second]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often, best = shared.value
        for batch in batches:
            links = batch.column(len(others)).to_pylist()
            ends = np.cumsum([0, *(len(x) // kind().itemsize for x in links)])
            at = np.searchsorted(known, np.frombuffer(b"".join(links), kind).astype(np.int64))
            totals = [np.append(0, np.cumsum(x[at]))[ends] if len(at) else ends * 0 for x in (best.astype(np.int64), often)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(len(others))), *(pa.array(np.diff(x)) for x in (ends, *totals))],
                [*others, "n_links", "n_best", "count_sum"])

    schema = aligned.select(others).schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    return aligned.select(*others, "links").mapInArrow(rate, schema)
