"""Groups of near-duplicate documents by weighted Jaccard similarity of word shingles.

1. One pass over the texts computes a digest, a BagMinHash signature and the
   compressed text of each document.  Exact copies collapse to one text.
2. Signatures are cut into bands; texts that agree in a band meet in a bucket.
3. Within a bucket, pairs whose signatures agree often enough are compared
   exactly, unless a chain of links joins them already.
4. Links become groups as connected components.

With 20 bands of 4 registers, a pair of similarity 0.8 meets with probability
0.99998.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.bagminhash import signatures
from creditlens.llm.components import connected_components
from creditlens.llm.wordhash import Words, pieces, window_hashes
from creditlens.session import fresh_folder, ship_package

BANDS = 20
ROWS = 4
#: A bucket of more texts is compared as pairs of blocks, each in a task of its own.
BLOCK = 2000
#: Share of registers below which a pair is not compared, this far (4.5 standard deviations) below the threshold.
MARGIN = 4.5


def shingle_bags(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted (text, shingle hash, count) of the word shingles; a shorter text is one shingle."""
    hashes = words.hashes()
    at = np.flatnonzero(words.whole(length))
    text, shingle = words.text[at], window_hashes(hashes, length)[at]
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    if len(short):
        whole = np.array([window_hashes(hashes[words.first[i]:words.first[i + 1]], sizes[i])[0] for i in short],
                         np.uint64)
        text, shingle = np.concatenate([text, short]), np.concatenate([shingle, whole])
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    starts = np.flatnonzero(new)
    return text[starts], shingle[starts], np.diff(starts, append=len(text))


def _sketch(column: pa.Array, length: int) -> Iterator[tuple]:
    """Per text: digest, bands, number of shingles and the compressed text; None for a text without words."""
    for _, words in pieces(column):
        n = len(words.first) - 1
        text, shingle, count = shingle_bags(words, length)
        registers = signatures(text, shingle, count, n, BANDS * ROWS)
        bands = (registers & np.uint64(0xFFFF)).astype(np.uint16).view(np.int64)
        sizes = np.bincount(text, count, n).astype(np.int64)
        raw = words.data.tobytes()
        compress = zstandard.ZstdCompressor(level=1).compress
        for i in range(n):
            body = raw[words.offsets[i]:words.offsets[i + 1]]
            yield (hashlib.blake2b(body, digest_size=16).digest(), bands[i], int(sizes[i]),
                   compress(body)) if sizes[i] else None


def _similarity(a: tuple, b: tuple) -> float:
    """Weighted Jaccard similarity of two bags (sorted shingles, counts, total)."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    shared = int((np.minimum(a[1], b[1][at]) * (b[0][at] == a[0])).sum())
    return shared / (a[2] + b[2] - shared)


def _links(band: int, ids: np.ndarray, bands: np.ndarray, sizes: np.ndarray, bags, blocks: np.ndarray,
           threshold: float) -> list[tuple[int, int]]:
    """Links that join the texts of a bucket whose similarity reaches the threshold.

    Each text first tries the one it agrees with most.  Then every pair that
    meets here first, and that no chain of links joins, is compared.
    """
    n, registers = len(ids), BANDS * ROWS
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []

    def compare(i: int, j: int) -> None:
        a, b = root(i), root(j)
        if a != b and _similarity(bags(i), bags(j)) >= threshold:
            parent[a] = b
            links.append((int(ids[i]), int(ids[j])))

    low = registers * threshold - MARGIN * np.sqrt(registers * threshold * (1 - threshold))
    cells = np.ascontiguousarray(bands).view(np.uint16)
    pairs = []
    for i in range(1, n):
        agree = (cells[:i] == cells[i]).sum(axis=1)
        fits = (agree >= low) & (np.minimum(sizes[:i], sizes[i]) >= threshold * np.maximum(sizes[:i], sizes[i]))
        near = np.flatnonzero(fits)
        if len(near):
            compare(i, int(near[agree[near].argmax()]))
            pairs.append((np.full(len(near), i), near))
    if pairs:
        left, right = (np.concatenate(x) for x in zip(*pairs, strict=True))
        roots = np.array([root(x) for x in range(n)])
        open_ = roots[left] != roots[right]
        left, right = left[open_], right[open_]
        if blocks.min() != blocks.max():
            across = blocks[left] != blocks[right]
            left, right = left[across], right[across]
        first = (bands[left] == bands[right]).argmax(axis=1) == band
        for i, j in zip(left[first].tolist(), right[first].tolist(), strict=True):
            compare(i, j)
    return links


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                          threshold: float = 0.8) -> DataFrame:
    """One row per document: its id, and ``group_id``, the least id of its group of near duplicates.

    Two documents are linked if the multisets of their ``length``-word shingles
    have a weighted Jaccard similarity of at least ``threshold``; groups are the
    connected components.  Words are runs without blanks, compared exactly, and a
    text of fewer words is one shingle.  Null texts and texts without words form
    groups of their own.  Repeated rows each get a row; rows that share an id
    share a group.  A null id is never a group's least id, so such a document
    without a partner has a null group.

    Every pair that shares a band is settled, so a bucket of n different texts
    costs up to n**2 signature comparisons; large buckets are spread over tasks
    in blocks of ``BLOCK`` texts.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x or (None, None, 0, None) for x in _sketch(batch.column(1), length)]
            if rows:
                columns = zip(*rows, strict=True)
                kinds = (pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), *(pa.array(x, t) for x, t in zip(columns, kinds, strict=True))],
                    ["id", "digest", "bands", "size", "body"])

    path = fresh_folder(spark, "signatures")
    schema = "id long, digest binary, bands array<long>, size long, body binary"
    (docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(sketch, schema)
     .write.option("compression", "zstd").parquet(path))
    sketches = spark.read.schema(schema).parquet(path)

    texts = (sketches.where("id is not null and digest is not null").groupBy("digest")
             .agg(F.min_by(F.struct("id", "size", "bands"), "id").alias("text")).select("digest", "text.*"))
    met = texts.select("id", "digest", F.posexplode("bands").alias("band", "value"))
    shared = (met.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
              .select("band", "value", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    buckets = (met.join(shared, ["band", "value"]).groupBy("id", "digest")
               .agg(F.collect_list(F.struct("band", "value", "blocks")).alias("buckets")))
    # The text's block meets every block of its bucket, itself included; the pair is named by both numbers.
    pairs = F.expr("""explode(transform(sequence(0, blocks - 1), b -> named_struct(
        'low', least(b, block), 'high', greatest(b, block))))""")
    in_buckets = (sketches.join(buckets, ["id", "digest"])
                  .select("id", "size", "bands", "body", F.explode("buckets").alias("at"))
                  .select("id", "size", "bands", "body", "at.*")
                  .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                  .withColumn("pair", pairs))
    keys = ["band", "value", "pair.low", "pair.high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in _runs(batches):
            found = _bucket_links(key[0], rows, length, threshold)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    links = (in_buckets.select(*keys, "block", "id", "size", "bands", "body")
             .repartition("band", "value", "low", "high").sortWithinPartitions("band", "value", "low", "high")
             .mapInArrow(link, "a long, b long"))
    groups = connected_components(links)
    named = (texts.select("digest", "id").join(groups, F.col("id") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "id").alias("group_id")))
    return (sketches.select("id", "digest").join(named, "digest", "left")
            .select(F.col("id").alias(id_col), F.coalesce("group_id", "id").alias("group_id")))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[pa.RecordBatch]]]:
    """The rows of each run of equal leading four columns, as slices of the batches."""
    last, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).cast(pa.int64()).to_numpy() for k in range(4)])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(keys[:, a].tolist())
            if key != last and held:
                yield last, held
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield last, held


def _bucket_links(band: int, rows: list[pa.RecordBatch], length: int, threshold: float) -> list[tuple[int, int]]:
    table = pa.Table.from_batches(rows).combine_chunks()
    n = table.num_rows
    block, ids, sizes = (table[k].to_numpy() for k in ("block", "id", "size"))
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(n, BANDS)
    known: dict[int, tuple] = {}

    def bag(i: int) -> tuple:
        if i not in known:
            data = np.frombuffer(zstandard.ZstdDecompressor().decompress(table["body"][i].as_py()), np.uint8)
            _, shingle, count = shingle_bags(Words(data, np.array([0, len(data)])), length)
            known[i] = shingle, count, int(count.sum())
        return known[i]

    return _links(band, ids, bands, sizes, bag, block, threshold)


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                           threshold: float = 0.8) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the least id stays, once.

    All columns stay.  Groups are those of ``near_duplicate_groups``.  Different texts
    that share an id stay or go together.  Of rows without an id, each text stays
    once; those without an id and a text all stay.
    """
    groups = near_duplicate_groups(docs.select(id_col, text_col), id_col, text_col, length, threshold)
    kept = groups.where(F.col(id_col) == F.col("group_id")).select(id_col).distinct()
    marked = docs.withColumn("__text", F.md5(F.col(text_col).cast("binary")))
    named = marked.where(F.col(id_col).isNotNull()).join(kept, id_col, "left_semi").dropDuplicates([id_col, "__text"])
    nameless = marked.where(F.col(id_col).isNull())
    once = nameless.where("__text is not null").dropDuplicates(["__text"])
    return named.unionByName(once).unionByName(nameless.where("__text is null")).select(docs.columns)
