"""Repair the structure of conversations with the cheapest edits.

A repaired conversation follows this grammar of role initials (system, user,
assistant)::

    Conversation -> nothing | Exchanges | s Exchanges
    Exchanges    -> u a | Exchanges u a

The parser keeps all parses of the turns so far in a graph-structured stack: each
may keep, rerole or delete the next turn, or insert one before it.  Parses with
the same top of the stack can go on in the same ways, so only the best of them
stays: the least cost, then the least audit (the initials of its edits).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import checkpointed, ship_package

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: Top of the stack after shifting a role initial; ``u a`` is reduced to exchanges (E) at once.
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("E", "u"): "u", ("u", "a"): "E"}
COMPLETE = ("", "E")
ROLES = {"u": "user", "a": "assistant"}
#: Turns after which audits are cut; shorter conversations are remembered, as many are alike.
CUT = 64
SENT_ROWS = 5000
BLANK = r"[\x20\x09-\x0D]"

Stacks = dict[str, tuple[int, int, str]]


def _best(stacks: Iterable[tuple[str, tuple[int, int, str]]]) -> Stacks:
    """Merge equal tops: the least cost, then the least audit stays."""
    merged: Stacks = {}
    for top, stack in stacks:
        if top not in merged or stack < merged[top]:
            merged[top] = stack
    return merged


def _with_inserts(stacks: Stacks) -> Stacks:
    """All stacks that up to two more inserted turns lead to; a third would only go in a circle."""
    for _ in range(2):
        more = [(SHIFT[top, role], (cost + INSERT, rank, audit + "I"))
                for top, (cost, rank, audit) in stacks.items() for role in ROLES if (top, role) in SHIFT]
        stacks = _best([*stacks.items(), *more])
    return stacks


def _edits(stacks: Stacks, turn: str) -> Iterator[tuple[str, tuple[int, int, str]]]:
    own, extra = turn.lower(), TRUNCATED * turn.isupper()
    for top, (cost, rank, audit) in stacks.items():
        yield top, (cost + DELETE, rank, audit + "D")
        if turn != "-":
            if (top, own) in SHIFT:
                yield SHIFT[top, own], (cost + extra, rank, audit + "K")
            for role in ROLES:
                if role != own and (top, role) in SHIFT:
                    yield SHIFT[top, role], (cost + REROLE + extra, rank, audit + "R")


def parse(turns: str) -> tuple[int, str]:
    """Least cost and audit (K keep, R rerole, D delete, I insert) that make a conversation regular.

    Each turn is its role's initial (``x``: another role), in upper case if its
    text is truncated, or ``-`` if it has to go.  Of equally cheap audits the
    first in ASCII order is returned.

    A stack is its cost, the rank of its audit up to the last cut, and the audit
    since then.  Audits at a cut all end with the edit of the same turn, so none
    is the beginning of another, and their ranks stay right whatever follows.
    """
    stacks: Stacks = {"": (0, 0, "")}
    tails: list[tuple | None] = [None]
    for k, turn in enumerate(turns):
        if k and k % CUT == 0:
            ranked = sorted(stacks, key=lambda top: stacks[top][1:])
            tails = [(tails[stacks[top][1]], stacks[top][2]) for top in ranked]
            stacks = {top: (stacks[top][0], rank, "") for rank, top in enumerate(ranked)}
        stacks = _best(_edits(_with_inserts(stacks), turn))
    cost, rank, audit = min(stack for top, stack in _with_inserts(stacks).items() if top in COMPLETE)
    parts, tail = [audit], tails[rank]
    while tail:
        tail, part = tail
        parts.append(part)
    return cost, "".join(reversed(parts))


@lru_cache(maxsize=50_000)
def _parse_short(turns: str) -> tuple[int, str]:
    return parse(turns)


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with plain column names, nulls in role and text as one space, and a digest of both."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         role.alias("role"), text.alias("text"))
            .withColumn("mark", F.unhex(F.md5(F.concat_ws("\0", "role", "text")))))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _sent(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, SENT_ROWS)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, field.type) for c, field in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def conversation_edits(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns stand in
    the order of ``turn``, nulls first; those of equal number by a digest of role
    and text.  Null roles and texts count as one space, a null ``conv_id`` as a
    conversation of its own.  Other columns are ignored; no turns give no rows.

    ``blank``, ``duplicate`` (role and text stood earlier) and ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end) count turns by their first fault, ``gaps``
    the missing turn numbers, ``illegal`` the neighbours whose roles don't follow
    each other.  ``cost`` and ``audit`` are those of ``parse``.

    Texts don't take part in the shuffles.  A conversation is parsed by one task,
    as its audit is one string, with about one byte of memory per turn.
    """
    ship_package(turns.sparkSession)
    names = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    schema = pa.schema([(n.split()[0], pa.string() if n.endswith("string") else pa.int64()) for n in names.split(", ")])
    earlier = F.row_number().over(Window.partitionBy("conv_id", "mark").orderBy(F.asc_nulls_first("turn"))) > 1
    initial = F.substring("role", 1, 1)
    narrow = (_marked(turns).select(
        "conv_id", "turn", "mark", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("filled"),
        F.col("text").rlike(rf"[.!?]{BLANK}*\z").alias("ended"))
        .withColumn("earlier", earlier))
    fault = F.when(~F.col("filled"), "b").when(F.col("earlier"), "d").when(F.col("ended"), "-").otherwise("t")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summaries() -> Iterator[tuple]:
            for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
                initials, faults, numbers, first, last = bytearray(), bytearray(), 0, None, None
                for _, turn, initial, fault in rows:
                    initials += initial.encode()
                    faults += fault.encode()
                    if turn is not None and turn != last:
                        first, last, numbers = turn if first is None else first, turn, numbers + 1
                gaps = last - first + 1 - numbers if numbers else 0
                roles = initials.decode()
                legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
                symbols = "".join("-" if f in "bd" else r.upper() if f == "t" else r
                                  for r, f in zip(roles, faults.decode(), strict=True))
                cost, audit = (_parse_short if len(symbols) <= CUT else parse)(symbols)
                yield (conversation, gaps, *(faults.count(f) for f in (b"b", b"d", b"t")),
                       len(roles) - 1 - legal, cost, audit)

        return _sent(summaries(), schema)

    return (narrow.select("conv_id", "turn", "initial", fault.alias("fault"), "mark", "earlier")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "mark", "earlier")
            .select("conv_id", "turn", "initial", "fault").mapInArrow(repair, names))


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns of one conversation, whose first row holds the audit."""
    audit, top, place = next(rows)[3], "", 0
    for edit in audit:
        role, text = next(rows)[1:3] if edit != "I" else (None, "")
        if edit == "D":
            continue
        initial = role[0] if edit == "K" else "a" if top == "u" else "u"
        top = SHIFT[top, initial]
        yield place, role if edit == "K" else ROLES[initial], text, edit
        place += 1


def repair_conversations(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after the ``edits`` of ``conversation_edits``: ``conv_id``, ``place`` from 0, ``role``, ``text``, ``edit``.

    Each partition holds whole conversations, their turns in order.  Each text is
    shuffled once and streams through, however long its conversation is.
    """
    ship_package(turns.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), *((c, pa.string()) for c in ("role", "text", "edit"))])
    kept = ["conv_id", "role", "text", "audit"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sent(((conversation, *turn) for conversation, rows in groupby(_rows(batches), key=lambda row: row[0])
                      for turn in _apply(rows)), schema)

    heads = edits.select("conv_id", "audit", F.lit(0).alias("part"))
    return (_marked(turns).withColumn("part", F.lit(1)).unionByName(heads, allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "mark").select(*kept)
            .mapInArrow(repair, "conv_id long, place long, role string, text string, edit string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of each conversation of ``repair_conversations``, as ``repaired_sha256``."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
                found = sha256()
                for _, place, role, text in rows:
                    found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conversation, found.hexdigest()

        return _sent(digests(), schema)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for each ``conv_id`` of ``conversations``.

    A conversation without turns has no faults, an empty audit and the digest of nothing.
    """
    edits = checkpointed(conversation_edits(turns))
    digests = conversation_digests(repair_conversations(turns, edits))
    counts = [c for c in edits.columns if c not in ("conv_id", "audit")]
    same = lambda other: F.col("c.conv_id").eqNullSafe(F.col(f"{other}.conv_id"))
    asked = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return (asked.alias("c").join(edits.alias("e"), same("e"), "left").join(digests.alias("d"), same("d"), "left")
            .select("c.conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
