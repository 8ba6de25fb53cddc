"""Benchmark passages in documents, found by SimHash fingerprints of word windows.

A document window that is similar enough to an item keeps a run of the item's
words intact (``intact_run``).  Each item is therefore fingerprinted in windows
sized after it, spaced so that every such run holds one of them, and so are all
rolling windows of the documents.  Fingerprints of 64 bits are cut into four
blocks: any two within ``RADIUS`` = 3 bits agree in one block at least, so four
table lookups find all of them.  For each pair, the document's item-sized windows
around that place are compared with the item by the exact weighted similarity of
word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.wordhash import ALPHANUMERIC, Words, pieces, window_hashes
from creditlens.session import ship_package

SHINGLE = 5
RADIUS = 3
#: Window sizes in words; byte counters allow 127 at most.
SIZES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96)
#: Text of the items that one pass over the documents holds in memory.
ITEM_BYTES = 16 << 20

_BITS = np.array([sum(1 << 8 * j for j in range(8) if i >> j & 1) for i in range(256)], np.uint64)


def simhashes(hashes: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """SimHash of every window of each size: bit by bit, the majority of its words' hash bits.

    Eight bits are counted at once, in the bytes of one integer.
    """
    sums = []
    for k in range(8):
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(np.take(_BITS, (hashes >> np.uint64(8 * k) & np.uint64(255)).astype(np.intp)), out=total[1:])
        sums.append(total)
    top, one = np.uint64(0x8080808080808080), np.uint64(0x0101010101010101)
    found = {}
    for size in sizes:
        n = len(hashes) - size + 1
        out = np.zeros(max(n, 0), np.uint64)
        if n > 0:
            for k, total in enumerate(sums):
                count = total[size:] - total[:n]
                count += one * np.uint64(127 - size // 2)
                count &= top
                count >>= np.uint64(7)
                count *= np.uint64(0x0102040810204080)
                count >>= np.uint64(56)
                count <<= np.uint64(8 * k)
                out |= count
        found[size] = out
    return found


def intact_run(n: int, threshold: float) -> int:
    """Least run of an item's ``n`` words that a window of at least the threshold's similarity keeps intact."""
    shingles = max(n - SHINGLE + 1, 1)
    # As many shingles differ on either side; each change within the run breaks four at least.
    lost = int(shingles * (1 - threshold) / (1 + threshold) + 1e-9)
    cut_off = int(shingles * (1 - threshold) + 1e-9)  # where the document ends within the passage
    return max(1, min((n - lost) // (lost // (SHINGLE - 1) + 1), n - cut_off))


def _bag(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(window_hashes(hashes, min(SHINGLE, len(hashes))), return_counts=True)


def _similarity(a: tuple, b: tuple) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    return shared / (int(a[1].sum()) + int(b[1].sum()) - shared)


class Items:
    """Benchmark items, indexed by the blocks of their fingerprints."""

    def __init__(self, ids: list, texts: list[str], threshold: float):
        self.threshold, self.ids, self.bags, self.lengths = threshold, [], [], []
        windows: dict[int, list] = {}
        for at, words in pieces(pc.utf8_lower(pa.array(texts, pa.string())), ALPHANUMERIC):
            hashes = words.hashes()
            for k in range(len(words.first) - 1):
                own = hashes[words.first[k]:words.first[k + 1]]
                if not len(own):
                    continue
                run = intact_run(len(own), threshold)
                size = max(s for s in SIZES if s <= max(1, run * 3 // 4))
                if len(own) < SHINGLE:
                    size = max(s for s in SIZES if s <= len(own))
                starts = range(0, len(own) - size + 1, run - size + 1)
                prints = simhashes(own, [size])[size]
                windows.setdefault(size, []).extend((int(prints[s]), len(self.ids), s) for s in starts)
                self.ids.append(ids[at + k])
                self.bags.append(_bag(own))
                self.lengths.append(len(own))
        self.index = {size: self._blocks(rows) for size, rows in windows.items()}

    @staticmethod
    def _blocks(rows: list[tuple]) -> tuple:
        prints, item, start = (np.array(x, t) for x, t in
                               zip(zip(*rows, strict=True), (np.uint64, np.int64, np.int64), strict=True))
        tables = []
        for block in prints.view(np.uint16).reshape(-1, RADIUS + 1).T:
            count = np.bincount(block, minlength=1 << 16)
            tables.append((np.argsort(block, kind="stable"), np.concatenate([[0], np.cumsum(count)]), count > 0))
        return prints, item, start, tables

    def near(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (position in ``prints``, item window) within the radius."""
        known, _, _, tables = self.index[size]
        at, window = [], []
        blocks = prints.view(np.uint16).reshape(-1, RADIUS + 1)
        for k, (order, first, used) in enumerate(tables):
            some = np.flatnonzero(np.take(used, blocks[:, k]))
            block = blocks[:, k].astype(np.int64)
            count = first[block[some] + 1] - first[block[some]]
            place = np.repeat(some, count)
            rank = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)
            other = order[first[block[place]] + rank]
            close = np.bitwise_count(prints[place] ^ known[other]) <= RADIUS
            at.append(place[close])
            window.append(other[close])
        pairs = np.unique(np.concatenate(at) * len(known) + np.concatenate(window))
        return pairs // len(known), pairs % len(known)

    def _windows(self, item: int, hashes: np.ndarray, begin: int) -> Iterator[tuple[float, int]]:
        """(similarity, first word) of the text's window at ``begin`` and of those near it that may reach the threshold.

        Words inserted or lost before the matching run shift the best window, each
        by one word and at the cost of one shingle at least.
        """
        bag, length = self.bags[item], self.lengths[item]
        total = int(bag[1].sum())

        def compare(first: int) -> tuple[float, int]:
            other = _bag(hashes[first:first + length])
            return _similarity(bag, other), int(other[1].sum())

        likeness, size = compare(begin)
        yield likeness, begin
        # A shift by one word brings in one shared shingle at most.
        lacking = self.threshold * total - likeness * (total + size) / (1 + likeness) - 1e-6
        reach = int(total * (1 - self.threshold) + 1e-9)
        for shift in range(max(1, int(np.ceil(lacking))), reach + 1):
            for first in (begin - shift, begin + shift):
                if 0 <= first < len(hashes):
                    yield compare(first)[0], first

    def leaks(self, words: Words) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, similarity, first word) of each item that a text holds, at its most similar window."""
        hashes = words.hashes()
        prints = simhashes(hashes, list(self.index))
        tried, best = set(), {}
        for size, (_, items, starts, _) in self.index.items():
            valid = np.flatnonzero(words.whole(size))
            at, window = self.near(size, prints[size][valid])
            for place, item, start in zip(valid[at].tolist(), items[window].tolist(), starts[window].tolist(),
                                          strict=True):
                text = int(words.text[place])
                low, high = int(words.first[text]), int(words.first[text + 1])
                begin = max(low, place - start)
                if (item, begin, text) in tried:
                    continue
                tried.add((item, begin, text))
                for likeness, word in self._windows(item, hashes[low:high], begin - low):
                    if likeness >= self.threshold and likeness > best.get((text, item), (0.0, 0))[0]:
                        best[text, item] = likeness, word
        for (text, item), (likeness, word) in sorted(best.items()):
            yield text, self.ids[item], likeness, word


def _item_blocks(items: DataFrame, id_col: str, text_col: str, threshold: float) -> Iterator[Items]:
    """The items in blocks of bounded text size, each fetched by itself."""
    named = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // ITEM_BYTES)
    for k in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).orderBy("id", "text").collect()
        yield Items([r.id for r in rows], [r.text for r in rows], threshold)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: the document's and the item's id, ``similarity`` and ``first_word``
    (the passage's place in the document, in words).  An item is held if some
    window of its length has a weighted Jaccard similarity of at least
    ``threshold`` with it, over 5-word shingles counted with repeats.  Case and
    punctuation don't count.  Items and texts without words match nothing; an
    item of fewer than five words has to be there word for word.  Repeated
    documents are reported once per row.

    The items are held by every task, in blocks of ``ITEM_BYTES`` with one pass
    over the documents each; the documents are not shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = f"`{id_col}` long, `{item_id_col}` long, similarity double, first_word long"
    texts = docs.select(F.col(id_col).cast("long"), text_col)
    found = spark.createDataFrame([], schema)
    for block in _item_blocks(items, item_id_col, item_text_col, threshold):
        found = found.union(texts.mapInArrow(_report(spark.sparkContext.broadcast(block), id_col, item_id_col), schema))
    return found


def _report(shared, id_col: str, item_id_col: str):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [(ids[at + text], item, likeness, word)
                    for at, words in pieces(pc.utf8_lower(batch.column(1)), ALPHANUMERIC)
                    for text, item, likeness, word in shared.value.leaks(words)]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                                             [id_col, item_id_col, "similarity", "first_word"])
    return report


def drop_leaking_documents(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                           item_text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, in the sense of ``find_leaks``, with all their columns."""
    spark = docs.sparkSession
    ship_package(spark)
    for block in _item_blocks(items, item_id_col, item_text_col, threshold):
        docs = docs.mapInArrow(_clean(spark.sparkContext.broadcast(block), text_col), docs.schema)
    return docs


def _clean(shared, text_col: str):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            texts = batch.column(batch.schema.get_field_index(text_col))
            for at, words in pieces(pc.utf8_lower(texts), ALPHANUMERIC):
                for text, *_ in shared.value.leaks(words):
                    keep[at + text] = False
            yield batch.filter(pa.array(keep))
    return clean
