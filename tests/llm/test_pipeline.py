"""The corpus pipeline on made-up documents with clashing column names, repeated and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long, p_toxic double, n_removed long, Size string, taken string"


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeghilmnorstu", k=draw.randint(2, 8))) for _ in range(n))


def tables(spark, folder, rows: list[tuple]) -> str:
    spark.createDataFrame([(*r, "s", 1, 0.9, 77, "own", "mine") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 10 == 9)) for k in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, prose(999, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_nothing_is_lost_but_what_a_stage_rejects(spark, tmp_path):
    clean = [(k, prose(k)) for k in range(40) if k % 10 != 9]
    toxic = [(k, f"{prose(k)} vilewordone vilewordtwo" * 2) for k in range(40) if k % 10 == 9]
    leak = (101, f"{prose(101)} {prose(999, 40)} {prose(102)}")
    rows = [*clean, *toxic, leak, (200, clean[3][1]), (3, prose(300)), (None, prose(301)), (None, prose(302)),
            (None, prose(302)), (400, None), (401, "")]
    found = corpus_pipeline.run(spark, tables(spark, tmp_path / "in", rows)).collect()
    texts = sorted(r.text for r in found)
    assert texts == sorted([*(t for _, t in clean), prose(300), prose(301), prose(302)])
    for row in found:
        assert (row.p_toxic, row.n_removed, row.Size, row.taken) == (0.9, 77, "own", "mine")
        assert row.n_chars == len(row.text) and 0 < row.new_taken <= 2 * row.new_size


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path / "in", [])).isEmpty()
