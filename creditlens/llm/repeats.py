"""Removal of word passages that an earlier document already holds.

Every document is cut into non-overlapping reference blocks, and the rolling
windows of all documents probe them.  With a block of ``(length + 1) // 2``
words, any repeated passage of ``length`` words covers one whole reference block
of each document that holds it, so no repeat is missed.  Around the hits, exact
windows of ``length`` words are compared and joined to maximal repeats.

Both comparisons go chunk by chunk: a chunk sends each different window once, to
the partition that owns its range of hash values, and gets one answer for each.
A passage that a third of all documents share thus costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.packing import CHUNK_BYTES, from_bytes, pack, unpack, written_chunks
from creditlens.llm.wordhash import Words, mix, pieces, window_hashes
from creditlens.session import ship_package

_LAST = np.iinfo(np.int64).max


def _column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def _ids(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return _column(batch, name).cast(pa.int64()).fill_null(_LAST).to_numpy(zero_copy_only=False)


def _places(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket number in the upper 32 bits and place within the bucket in the lower; keeps the order of ``hashes``."""
    low = np.uint64(0xFFFFFFFF)
    n, half = np.uint64(buckets), np.uint64(32)
    return (hashes >> half) * n + (((hashes & low) * n) >> half)


def _slices(places: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The run of sorted ``places`` that each bucket owns."""
    owner = (places >> np.uint64(32)).astype(np.int64)
    starts, _ = _groups(owner)
    for a, n in zip(starts.tolist(), np.diff(starts, append=len(owner)).tolist(), strict=True):
        yield int(owner[a]), slice(a, a + n)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each run of equal sorted keys, and each key's run."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _block_hashes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the rolling windows of ``block`` words and their starts; the lowest bit marks reference blocks."""
    at = np.flatnonzero(words.whole(block))
    hashes = window_hashes(words.hashes(), block)[at]
    reference = (at - words.first[words.text[at]]) % block == 0
    return (hashes & ~np.uint64(1)) | reference.astype(np.uint64), at


def _probes(batch: pa.RecordBatch, text_col: str, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's different windows as sorted places, each with bit 0 (a reference block) and bit 1 (seen twice)."""
    found = [_block_hashes(words, block)[0] for _, words in pieces(_column(batch, text_col))]
    hashes = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    if not len(hashes):
        return hashes, np.zeros(0, np.uint8)
    places = _places(hashes & ~np.uint64(1), buckets)
    starts, _ = _groups(places)
    reference = np.maximum.reduceat(hashes & np.uint64(1), starts).astype(np.uint8)
    twice = (np.diff(starts, append=len(places)) > 1).astype(np.uint8)
    return places[starts], reference | twice << 1


def _answers(batches: Iterator[pa.RecordBatch], answer) -> Iterator[pa.RecordBatch]:
    """Answer all messages of this partition, bucket by bucket."""
    rows: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            rows.setdefault(row["bucket"], []).append(row)
    for bucket in list(rows):
        asked = rows.pop(bucket)
        for row, reply in zip(asked, answer(asked), strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["chunk"]], pa.int64()), pa.array([bucket], pa.int32()), pa.array([reply], pa.binary())],
                ["chunk", "bucket", "reply"])


def _match_blocks(asked: list[dict]) -> list[bytes]:
    """Bit by bit: whether a window equals a reference block and occurs more than once in the corpus."""
    places = [unpack(row["places"], np.uint32) for row in asked]
    flags = np.concatenate([unpack(row["flags"], np.uint8) for row in asked])
    ends = np.cumsum([len(x) for x in places])
    keyed = np.concatenate(places).astype(np.uint64) << np.uint64(32) | np.arange(ends[-1], dtype=np.uint64)
    keyed.sort()
    entry = (keyed & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts, group = _groups(keyed >> np.uint64(32))
    seen = np.bitwise_or.reduceat(flags[entry], starts)
    many = (np.diff(starts, append=len(keyed)) > 1) | (seen & 2 > 0)
    hit = np.zeros(len(keyed), bool)
    hit[entry] = (many & (seen & 1 > 0))[group]
    return [np.packbits(x).tobytes() for x in np.split(hit, ends[:-1])]


def _candidates(batch: pa.RecordBatch, replies: list[dict], id_col: str, text_col: str, length: int, block: int,
                buckets: int) -> dict[str, np.ndarray]:
    """The windows of ``length`` words around hits.

    Returns the different ones, sorted, as ``first`` and ``second`` hash with
    the least id that holds each (``least``), and for each occurrence its text
    (``text``), first word within the text (``word``) and window (``window``).
    """
    places, _ = _probes(batch, text_col, block, buckets)
    hit = np.zeros(len(places), bool)
    bits = {r["bucket"]: r["reply"] for r in replies}
    for bucket, part in _slices(places):
        hit[part] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=part.stop - part.start).astype(bool)
    known = places[hit]
    found: list[tuple] = []
    for base, words in pieces(_column(batch, text_col)):
        hashes, at = _block_hashes(words, block)
        if not len(known) or not len(at):
            continue
        asked = _places(hashes & ~np.uint64(1), buckets)
        near = np.zeros(len(words) + 1, np.int64)
        near[at + 1] = known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] == asked
        np.cumsum(near, out=near)
        start = np.flatnonzero(words.whole(length))
        start = start[near[start + length - block + 1] > near[start]]
        plain = words.hashes()
        found.append((window_hashes(plain, length)[start], window_hashes(mix(plain + np.uint64(1)), length)[start],
                      words.text[start] + base, start - words.first[words.text[start]]))
    if not found:
        none = np.zeros(0, np.int64)
        return {"first": none.astype(np.uint64), "second": none.astype(np.uint64), "least": none, "text": none,
                "word": none, "window": none}
    first, second, text, word = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((second, first))
    first, second, text, word = first[order], second[order], text[order], word[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    starts = np.flatnonzero(new)
    least = np.minimum.reduceat(_ids(batch, id_col)[text], starts) if len(starts) else np.zeros(0, np.int64)
    return {"first": first[starts], "second": second[starts], "least": least, "text": text, "word": word,
            "window": np.cumsum(new) - 1}


def _match_windows(asked: list[dict]) -> list[bytes]:
    """For each window, by how much the corpus's least id lies below the chunk's own."""
    first = [unpack(row["first"], np.uint64) for row in asked]
    second = np.concatenate([np.frombuffer(row["second"], np.uint32) for row in asked])
    least = np.concatenate([unpack(row["least"], np.int64) for row in asked])
    ends = np.cumsum([len(x) for x in first])
    whole = np.concatenate(first)
    order = np.lexsort((second, whole))
    new = np.ones(len(order), bool)
    new[1:] = (whole[order][1:] != whole[order][:-1]) | (second[order][1:] != second[order][:-1])
    lowest = np.minimum.reduceat(least[order], np.flatnonzero(new))
    below = np.zeros(len(order), np.uint64)
    below[order] = least[order].astype(np.uint64) - lowest[np.cumsum(new) - 1].astype(np.uint64)
    return [pack(x) for x in np.split(below, ends[:-1])]


def _without(words: Words, repeated: np.ndarray) -> list[str]:
    """Each text without its repeated words and the separators that follow them."""
    keep = np.zeros(len(words.data) + 1, np.int8)
    text_end = words.offsets[1:][words.text]
    following = np.minimum(np.append(words.start[1:], len(words.data)), text_end)
    np.add.at(keep, words.start[repeated], 1)
    np.add.at(keep, following[repeated], -1)
    left = np.cumsum(keep, dtype=np.int8)[:-1] == 0
    ends = np.concatenate([[0], np.cumsum(left)])[words.offsets]
    data = words.data[left].tobytes()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut from each text the words that a window of ``length`` words shares with a document of smaller id.

    A word goes if any window of ``length`` consecutive words that covers it also
    occurs in a document with a smaller id; windows are judged on the input.
    Words are runs without blanks, compared exactly.  All columns stay; the text
    column holds what is left, and ``n_words`` and ``n_removed`` (long) are added
    (columns of these names in the input are replaced).  A null text stays null
    and has no words; texts shorter than the window keep every word.  Rows with
    equal ids never shorten each other; a null id counts as the largest.  Text
    without repeats is returned unchanged.

    Memory per task follows ``chunk_bytes``, the longest document and the size of
    a shuffle partition (``spark.sql.shuffle.partitions``).
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_words", "n_removed")
    block = (length + 1) // 2
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = written_chunks(docs, text_col, chunk_bytes)

    def ask_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                places, flags = _probes(from_bytes(data), text_col, block, buckets)
                rows = [(chunk, bucket, pack(places[part].astype(np.uint32)), pack(flags[part]))
                        for bucket, part in _slices(places)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else [[]] * 4,
                                                    (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                    ["chunk", "bucket", "places", "flags"])

    def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _candidates(from_bytes(row["data"]), row["replies"] or [], id_col, text_col, length, block,
                                    buckets)
                rows = [(row["chunk"], bucket, pack(found["first"][part]),
                         found["second"][part].astype(np.uint32).tobytes(), pack(found["least"][part]))
                        for bucket, part in _slices(_places(found["first"], buckets))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else [[]] * 5,
                                                    (pa.int64(), pa.int32(), *[pa.binary()] * 3), strict=True)],
                    ["chunk", "bucket", "first", "second", "least"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = from_bytes(row["data"])
                found = _candidates(data, row["replies"] or [], id_col, text_col, length, block, buckets)
                below = np.zeros(len(found["first"]), np.uint64)
                replies = {r["bucket"]: r["reply"] for r in row["answers"] or []}
                for bucket, part in _slices(_places(found["first"], buckets)):
                    below[part] = unpack(replies[bucket], np.uint64)
                lowest = (found["least"].astype(np.uint64) - below).astype(np.int64)
                earlier = lowest[found["window"]] < _ids(data, id_col)[found["text"]]
                yield _cut(data, found["text"][earlier], found["word"][earlier])

    def _cut(data: pa.RecordBatch, text: np.ndarray, word: np.ndarray) -> pa.RecordBatch:
        column = _column(data, text_col)
        order = np.argsort(text, kind="stable")
        text, word = text[order], word[order]
        texts, n_words, n_removed = [], [], []
        for base, words in pieces(column):
            here = slice(*np.searchsorted(text, [base, base + len(words.first) - 1]))
            starts = words.first[text[here] - base] + word[here]
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + length, -1)
            repeated = np.cumsum(cover)[:-1] > 0
            texts += _without(words, repeated)
            n_words.append(np.diff(words.first))
            n_removed.append(np.diff(np.concatenate([[0], np.cumsum(repeated)])[words.first]))
        kept = pa.array(texts, column.type, mask=column.is_null().to_numpy(zero_copy_only=False))
        columns = [kept if name == text_col else _column(data, name) for name in data.schema.names]
        counts = [pa.array(np.concatenate(x), pa.int64()) for x in (n_words, n_removed)]
        return pa.RecordBatch.from_arrays([*columns, *counts], [*data.schema.names, "n_words", "n_removed"])

    def answered(asked: DataFrame, answer, name: str) -> DataFrame:
        return (asked.repartitionById(buckets, F.col("bucket"))
                .mapInArrow(lambda b: _answers(b, answer), "chunk long, bucket int, reply binary")
                .groupBy("chunk").agg(F.collect_list(F.struct("bucket", "reply")).alias(name)))

    asked = chunks.mapInArrow(ask_blocks, "chunk long, bucket int, places binary, flags binary")
    near = chunks.join(answered(asked, _match_blocks, "replies"), "chunk", "left")
    asked = near.mapInArrow(ask_windows, "chunk long, bucket int, first binary, second binary, least binary")
    found = near.join(answered(asked, _match_windows, "answers"), "chunk", "left")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return found.mapInArrow(cut, schema)
