"""Batched calls to user-supplied models inside Spark tasks.

A *backend factory* is a picklable, zero-argument callable that runs once per
task (on the executor) and returns a function mapping a list of inputs to a
list of outputs.  Rows are sent in Arrow batches through ``mapInPandas``;
each row is retried up to ``max_attempts`` times with a pause between
attempts, and a row that still fails is marked (``error``) instead of
stopping the batch.

Spark may re-run a task (executor loss, speculation), so calls are
at-least-once: write the result before branching on it, keyed by the
request key, and resume by skipping keys that already have a reply.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import ship_package

BackendFactory = Callable[[], Callable[[list], list]]


def exponential_wait(attempt: int) -> float:
    """Seconds to wait after failed attempt ``attempt`` (0-based): 1, 2, 4, ..."""
    return float(2 ** attempt)


def linear_wait(delay: float = 1.0) -> Callable[[int], float]:
    """Waits of ``delay * (attempt + 1)`` seconds."""
    return lambda attempt: delay * (attempt + 1)


def _call_rows(inputs: list, backend: Callable[[list], list], max_attempts: int,
               wait: Callable[[int], float], pause: float) -> tuple[list, list, list]:
    """Call ``backend`` on each input alone, retrying failures; returns replies,
    attempts and errors aligned with ``inputs``."""
    replies, attempts, errors = [], [], []
    for item in inputs:
        reply, error, used = None, None, 0
        for attempt in range(max_attempts):
            used = attempt + 1
            try:
                out = backend([item])
                if not out or out[0] is None:
                    raise ValueError("empty reply")
                reply, error = out[0], None
                break
            except Exception as exc:
                # A failed row never stops the batch: record the error and retry.
                error = f"{type(exc).__name__}: {exc}"
                if attempt + 1 < max_attempts:
                    time.sleep(wait(attempt))
        replies.append(reply)
        attempts.append(used)
        errors.append(error)
        if pause:
            time.sleep(pause)
    return replies, attempts, errors


def complete_prompts(df: DataFrame, backend_factory: BackendFactory, prompt_col: str = "prompt",
                     max_attempts: int = 3, wait: Callable[[int], float] = exponential_wait,
                     pause: float = 0.0, partitions: int | None = None,
                     strip: bool = False) -> DataFrame:
    """Add ``reply`` (string), ``attempts`` (int) and ``error`` (string) to ``df``.

    ``partitions`` bounds how many tasks call the model at once (pacing
    across the cluster); ``pause`` paces calls inside a task.  With
    ``strip`` the reply is trimmed.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [
        T.StructField("reply", T.StringType()), T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType())])
    source = df.repartition(partitions) if partitions else df

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = backend_factory()
        for pdf in batches:
            prompts = [p if isinstance(p, str) else "" for p in pdf[prompt_col]]
            replies, attempts, errors = _call_rows(prompts, backend, max_attempts, wait, pause)
            if strip:
                replies = [r.strip() if isinstance(r, str) else r for r in replies]
            out = pdf.copy()
            out["reply"] = replies
            out["attempts"] = pd.Series(attempts, dtype="int32", index=pdf.index)
            out["error"] = errors
            yield out

    return source.mapInPandas(run, schema)


def score_texts(df: DataFrame, backend_factory: BackendFactory, text_col: str = "text",
                batch_size: int = 32, max_attempts: int = 3,
                wait: Callable[[int], float] = exponential_wait,
                partitions: int | None = None) -> DataFrame:
    """Add ``logit_negative, logit_neutral, logit_positive`` from a three-class model.

    Texts go to the backend ``batch_size`` at a time (NULL as empty text).
    A batch that keeps failing is retried row by row; rows that still fail
    get NULL logits and an ``error``.  The backend owns truncation to its
    input window.
    """
    ship_package(df.sparkSession)
    names = ["logit_negative", "logit_neutral", "logit_positive"]
    schema = T.StructType(df.schema.fields + [T.StructField(n, T.DoubleType()) for n in names]
                          + [T.StructField("error", T.StringType())])
    source = df.repartition(partitions) if partitions else df

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = backend_factory()
        for pdf in batches:
            texts = [t if isinstance(t, str) else "" for t in pdf[text_col]]
            logits: list = [None] * len(texts)
            errors: list = [None] * len(texts)
            for start in range(0, len(texts), batch_size):
                chunk = texts[start:start + batch_size]
                done = False
                for attempt in range(max_attempts):
                    try:
                        out = backend(chunk)
                        if len(out) != len(chunk):
                            raise ValueError("backend returned a different number of rows")
                        logits[start:start + len(chunk)] = out
                        done = True
                        break
                    except Exception:
                        # The whole batch failed; retry it, then fall back to single rows.
                        if attempt + 1 < max_attempts:
                            time.sleep(wait(attempt))
                if not done:
                    for i, text in enumerate(chunk):
                        try:
                            logits[start + i] = backend([text])[0]
                        except Exception as exc:
                            # Keep the row with NULL logits and say why.
                            errors[start + i] = f"{type(exc).__name__}: {exc}"
            out = pdf.copy()
            for j, n in enumerate(names):
                out[n] = [float(v[j]) if v is not None and v[j] is not None else None
                          for v in logits]
                out[n] = out[n].astype("float64")
            out["error"] = errors
            yield out

    return source.mapInPandas(run, schema)
