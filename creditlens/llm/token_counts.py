"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie.  When the next byte leaves the trie, a failure link
leads to the state after the tokens that are certain by then, and their number
was counted beforehand.  So each byte is read once, however long the tokens are.
All different words of a batch go through the automaton side by side, until only
a few long ones are left; these are read one after another.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.wordhash import Words, pieces
from creditlens.session import ship_package

#: Text that is counted at once; equal words within it are counted once.
COUNT_BYTES = 4 << 20
#: With fewer words than this left, a plain loop over their bytes is faster than array steps.
FEW_WORDS = 100


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Tokens of a rank file (a base64 token and a number on each line); by default one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class MatchAutomaton:
    """Counts tokens of byte strings; every single byte is a token, in the vocabulary or not."""

    def __init__(self, tokens: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        final = [False]
        for token in [*tokens, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    final.append(False)
                node = children[node][byte]
            final[node] = node > 0
        fail, popped, rest = [0] * len(children), [0] * len(children), [0] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                if final[node]:
                    popped[node] = 1
                else:
                    state, count = fail[parent], popped[parent]
                    while byte not in children[state]:
                        count += popped[state]
                        state = fail[state]
                    fail[node], popped[node] = children[state][byte], count
                rest[node] = popped[node] + rest[fail[node]]
                queue.append(node)
        edges = sorted((node << 8 | byte, child) for node, row in enumerate(children) for byte, child in row.items())
        self.keys, self.children = (np.array(x, np.int64) for x in zip(*edges, strict=True))
        self.fail, self.popped, self.rest = (np.array(x, np.int64) for x in (fail, popped, rest))

    def _read(self, state: np.ndarray, count: np.ndarray, at: np.ndarray, byte: np.ndarray) -> None:
        """Feed one byte to each of the strings ``at``."""
        while len(at):
            key = state[at] << 8 | byte
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[place] == key
            state[at[found]] = self.children[place[found]]
            at, byte = at[~found], byte[~found]
            count[at] += self.popped[state[at]]
            state[at] = self.fail[state[at]]

    @cached_property
    def _plain(self) -> tuple[dict[int, int], list[int], list[int]]:
        """Edges, failure links and popped tokens for the plain loop."""
        return (dict(zip(self.keys.tolist(), self.children.tolist(), strict=True)), self.fail.tolist(),
                self.popped.tolist())

    def _read_rest(self, state: int, rest: bytes) -> tuple[int, int]:
        """The state after ``rest``, and the tokens popped on the way."""
        edges, fail, popped = self._plain
        count = 0
        for byte in rest:
            while (following := edges.get(state << 8 | byte)) is None:
                count += popped[state]
                state = fail[state]
            state = following
        return state, count

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, lead: bytes = b"") -> np.ndarray:
        """Number of tokens of each range of ``data``, with ``lead`` before it."""
        state, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        order = np.argsort(start - end, kind="stable")  # longest first
        length = (end - start)[order]
        for byte in lead:
            self._read(state, count, np.arange(len(start)), np.full(len(start), byte, np.int64))
        for k in range(int(length[0]) if len(length) else 0):
            at = order[:np.searchsorted(-length, -k)]
            if len(at) < FEW_WORDS:
                for i in at:
                    state[i], popped = self._read_rest(int(state[i]), data[start[i] + k:end[i]].tobytes())
                    count[i] += popped
                break
            self._read(state, count, at, data[start[at] + k].astype(np.int64))
        return count + self.rest[state]


def _count(words: Words, automaton: MatchAutomaton) -> np.ndarray:
    _, first, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
    tokens = automaton.count(words.data, words.start[first], words.end[first], b" ")[back]
    return np.diff(np.concatenate([[0], np.cumsum(tokens)])[words.first])


def count_tokens(docs: DataFrame, tokens: Iterable[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_words`` and ``n_tokens`` of each document, beside its id.

    Each blank-separated word, with one space before it, is cut into the longest
    tokens from left to right.  Bytes that begin no token count as one each.
    Null and empty texts have none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(MatchAutomaton(tokens))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.diff(words.first), _count(words, shared.value))
                     for _, words in pieces(batch.column(1), size=COUNT_BYTES)]
            counts = [np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)]) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in counts)],
                                             [id_col, "n_words", "n_tokens"])

    return (docs.select(F.col(id_col).cast("long"), text_col)
            .mapInArrow(measure, f"`{id_col}` long, n_words long, n_tokens long"))
