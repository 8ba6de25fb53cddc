"""Text statistics and quality rules learned from labels.

A decision list is an ordered list of rules, each a few thresholds joined by
"and".  Rules are found one at a time: grow one on part of the labelled rows,
prune it on the rest, drop the rows it covers, go on.  The result is a plain
Spark expression that anyone can read.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.wordhash import BLANK_SEPARATED, Words, mix, pieces, window_hashes
from creditlens.session import ship_package

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]
#: Labelled rows used for learning, at most; a seeded hash of the id chooses them.
TRAINING_ROWS = 20_000


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[[ord(c) for c in characters]] = True
    return found


_SYMBOLS, _MARKS = _table("#*$%&|<>"), _table("!?")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes of parts of texts: which occur again in their text, and which have occurred before."""
    keys = mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, before


def _counts(words: Words) -> np.ndarray:
    data, offsets, n = words.data, words.offsets, len(words.offsets) - 1

    def each(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])

    inside = np.take(BLANK_SEPARATED, data)
    breaks = np.flatnonzero(data == 0x0A)
    start = np.concatenate([offsets[:-1], breaks + 1])
    line_text = np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((start, line_text))
    start, line_text = start[order], line_text[order]
    end = np.append(start[1:] - 1, len(data))
    last = np.append(line_text[1:] != line_text[:-1], True)
    end[last] = offsets[line_text[last] + 1]
    filled = np.diff(np.searchsorted(words.start, np.stack([start, end])), axis=0)[0] > 0
    start, end, line_text = start[filled], end[filled], line_text[filled]
    _, copies = _repeats(line_text, words.range_hashes(start, end))

    at = np.flatnonzero(words.whole(3))
    twice, _ = _repeats(words.text[at], window_hashes(words.hashes(), 3)[at])
    cover = np.zeros(len(words) + 3, bool)
    for k in range(3):
        cover[at[twice] + k] = True
    return np.column_stack([
        np.diff(words.first), each(inside & (data & 0xC0 != 0x80)), each(np.take(_SYMBOLS, data)),
        np.bincount(line_text[copies], minlength=n), np.bincount(words.text[cover[:len(words)]], minlength=n),
        each(np.take(_MARKS, data)), each(np.take(_CAPITALS, data))])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per document, as longs beside the id; a null text has none of anything.

    ``n_words`` blank-separated words with ``word_chars`` characters; ``n_symbols``
    of ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_repeat_words`` words in runs of three that the text holds twice or more;
    ``n_marks`` of ``!?``; ``n_capitals`` from A to Z.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.concatenate([np.zeros((0, len(COUNTS)), np.int64),
                                    *(_counts(words) for _, words in pieces(batch.column(1)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in table.T)],
                                             [id_col, *COUNTS])

    schema = ", ".join([f"`{id_col}` long", *(f"{c} long" for c in COUNTS)])
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(measure, schema)


def shares() -> dict[str, Column]:
    """The measures that rules set thresholds on; 0 for a text without words."""
    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    return {"words": F.col("n_words").cast("double"), "word_length": share("word_chars", "n_words"),
            "symbols": share("n_symbols", "word_chars"), "repeated_words": share("n_repeat_words", "n_words"),
            "repeated_lines": share("n_dup_lines", "n_words"), "marks": share("n_marks", "n_words"),
            "capitals": share("n_capitals", "word_chars")}


@dataclass
class Rule:
    """Thresholds (measure, ">=" or "<", value) that all have to hold."""

    thresholds: list[tuple[str, str, float]]

    def column(self) -> Column:
        found = F.lit(True)
        for name, sign, value in self.thresholds:
            found &= (F.col(name) >= value) if sign == ">=" else (F.col(name) < value)
        return found

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        tests = {">=": operator.ge, "<": operator.lt}
        found = np.ones(len(next(iter(values.values()))), bool)
        for name, sign, value in self.thresholds:
            found &= tests[sign](values[name], value)
        return found


def decision_list(rules: Sequence[Rule]) -> Column:
    """The number of the first rule that covers a row, from 1; 0 if none does."""
    found = F
    for k, rule in enumerate(rules, 1):
        found = found.when(rule.column(), k)
    return found.otherwise(0) if rules else F.lit(0)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the threshold with the greatest information gain until no good row is covered."""
    rule, covered = Rule([]), np.ones(len(bad), bool)
    while len(rule.thresholds) < most and (covered & ~bad).any():
        base = np.log2((covered & bad).sum() / covered.sum())
        best = (1e-9, None)
        for name, column in values.items():
            x, y = column[covered], bad[covered]
            order = np.argsort(x, kind="stable")
            x, hits = x[order], np.concatenate([[0], np.cumsum(y[order])])
            cut = np.flatnonzero(x[1:] > x[:-1]) + 1
            for sign, hit, size in (("<", hits[cut], cut), (">=", hits[-1] - hits[cut], len(x) - cut)):
                gain = np.where(hit > 0, hit * (np.log2(np.maximum(hit, 1) / size) - base), 0)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (name, sign, float((x[cut[k]] + x[cut[k] - 1]) / 2)))
        if best[1] is None:
            break
        rule.thresholds.append(best[1])
        covered = rule.covers(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, seed: int = 5, most_thresholds: int = 4,
                most_rules: int = 12, precision: float = 0.95) -> list[Rule]:
    """Rules that cover bad rows, in order.

    Two thirds of the rows grow a rule, the others prune it: thresholds go from
    its end while that doesn't make it worse.  A rule that is wrong there more
    often than ``precision`` allows ends the list.
    """
    left = np.ones(len(bad), bool)
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    rules: list[Rule] = []

    def worth(rule: Rule, rows: np.ndarray) -> tuple[float, int]:
        covered = rule.covers(values) & rows
        hits = int((covered & bad).sum())
        return (hits + 1) / (int(covered.sum()) + 2), hits

    while len(rules) < most_rules and (left & growing & bad).any():
        rows = left & growing
        rule = _grow({k: v[rows] for k, v in values.items()}, bad[rows], most_thresholds)
        test = left & ~growing
        shorter = [Rule(rule.thresholds[:k]) for k in range(len(rule.thresholds), 0, -1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: worth(r, test))
        covered = rule.covers(values) & left
        hits, total = int((covered & test & bad).sum()), int((covered & test).sum())
        if not total or hits < precision * total:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_quality_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                      rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules for label 0 from the labelled documents, ``rows`` of them at most.

    Null labels are left out; without labels of both kinds there are no rules.
    """
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias(id_col)).agg(F.min(label_col).alias("label"))
              .orderBy(F.xxhash64(F.lit(3), id_col), id_col).limit(rows))
    measures = shares()
    found = (statistics.join(F.broadcast(sample), id_col)
             .select(id_col, "label", *(c.cast("double").alias(k) for k, c in measures.items()))
             .dropDuplicates([id_col]).toArrow().sort_by(id_col))
    bad = found["label"].to_numpy() == 0
    return learn_rules({k: found[k].to_numpy() for k in measures}, bad) if bad.any() and not bad.all() else []


def with_rule_number(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule``: the number of the first rule that covers the document, or 0."""
    measures = shares()
    columns = statistics.columns
    return (statistics.select("*", *(c.alias(k) for k, c in measures.items()))
            .select(*columns, decision_list(rules).cast("int").alias("rule")))
