"""Mixing, classifiers, archives, notices and URL lists, on rows made up for the tests."""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm.licenses import known_texts, scan_licenses
from creditlens.llm.mixing import mix_sources, sainte_lague, source_seats, source_targets, with_mix
from creditlens.llm.quality import learn_rules
from creditlens.llm.toxicity import fit_chain, with_toxicity
from creditlens.llm.url_lists import listed_captures
from creditlens.llm.warc import payload_digest, read_archives, record, salvage, write_archives


def test_seats_go_to_the_highest_quotients():
    draw = random.Random(4)
    for _ in range(200):
        weights = [draw.choice([0, 1, 2, 3.5, 10, 53]) for _ in range(draw.randint(1, 6))]
        caps, seats = [draw.randint(0, 9) for _ in weights], draw.randint(0, 30)
        got = [0] * len(weights)
        for _ in range(seats):
            open_ = [k for k in range(len(weights)) if got[k] < caps[k] and weights[k] > 0]
            if open_:
                got[max(open_, key=lambda k: (weights[k] / (2 * got[k] + 1), -k))] += 1
        assert sainte_lague(weights, seats, caps) == got


def capped_targets(sizes, weights, total, most):
    """Share by weight, fill the sources whose share is above their cap, and share the rest again."""
    targets, open_ = [0.0] * len(sizes), {k for k, s in enumerate(sizes) if s > 0}
    while open_:
        share = (total - sum(targets)) / sum(weights[k] for k in open_)
        full = {k for k in open_ if share * weights[k] >= most * sizes[k]}
        if not full:
            for k in open_:
                targets[k] = share * weights[k]
            break
        for k in full:
            targets[k] = float(most * sizes[k])
        open_ -= full
    return targets


def test_excess_over_the_cap_is_shared_again(spark):
    draw = random.Random(6)
    cases = [([10, 100, 100, 0], [5, 2, 1, 5], 315), ([], [], 0), ([0, 0], [5, 2], 0)]
    for n in (3, 40):
        sizes = [int(10 ** draw.uniform(0, 6)) for _ in range(n)]
        cases.append((sizes, [(5, 2, 1)[k % 3] for k in range(n)], 1.5 * sum(sizes)))
    for sizes, weights, total in cases:
        rows = spark.createDataFrame([(k, *r) for k, r in enumerate(zip(sizes, map(float, weights)))],
                                     "k int, source_size long, weight double")
        found = [r.target for r in source_targets(rows, total, 2).orderBy("k").collect()]
        assert found == pytest.approx(capped_targets(sizes, weights, total, 2))
    assert capped_targets([10, 100, 100, 0], [5, 2, 1, 5], 315, 2) == pytest.approx([20, 590 / 3, 295 / 3, 0])


def test_seats_of_a_table_go_to_the_highest_quotients(spark):
    draw = random.Random(7)
    for n, seats in ((1, 5), (5, 17), (60, 40), (60, 0), (60, 10**6), (60, 900)):
        weights = [draw.choice([0.0, 1.0, 2.0, 3.5, 10.0, 5300.0]) for _ in range(n)]
        caps = [draw.randint(0, 400) for _ in range(n)]
        rows = spark.createDataFrame(list(zip(range(n), weights, caps)), "__place long, target double, room long")
        found = [r.seats for r in source_seats(rows, seats).orderBy("__place").collect()]
        assert found == sainte_lague(weights, seats, caps)


def test_very_many_sources(spark):
    docs = spark.range(200_000).select(
        F.col("id").alias("doc_id"), F.format_string("site-%06d", "id").alias("source"),
        F.expr("repeat('w ', cast(100 + id % 150 as int))").alias("text"))
    found = mix_sources(docs).agg(F.count("*").alias("n"), F.sum("taken").alias("taken"), F.sum("target").alias("target"),
                                  F.max(F.abs(F.col("taken") - F.col("target"))).alias("off")).first()
    assert found.n == 200_000 and abs(found.taken / found.target - 1) < 0.02 and found.off < 130


def test_each_source_is_taken_near_its_target(spark):
    draw = random.Random(5)
    rows = [(k, "w " * draw.randint(0, 900), draw.choice(["b", "a", None, "c"]), 1) for k in range(600)]
    rows += [(None, "null id", "a", 1), (5, None, "a", 1), (5, None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(docs.repartition(5)).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    totals = {s: sum(r["size"] for r in found if r.source == s) for s in ("a", "b", "c", None)}
    targets = capped_targets(list(totals.values()), [5, 2, 1, 5], 1.5 * sum(totals.values()), 2)
    for (source, total), target in zip(totals.items(), targets, strict=True):
        own = [r for r in found if r.source == source]
        assert all(r.source_size == total and r.target == pytest.approx(target) for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 130
    assert sorted(map(str, mix_sources(docs.repartition(2)).collect())) == sorted(map(str, found))
    assert with_mix(docs).where("doc_id >= 0 and taken = 0").count() == 0
    assert mix_sources(docs.limit(0)).collect() == []


def test_documents_without_an_id_keep_their_own_part_of_the_mix(spark):
    rows = [(None if k % 2 else k // 4, f"w{k} " * (k % 90), "ab"[k % 3 == 0], k) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    kept = with_mix(docs.repartition(4)).collect()
    total = lambda found: {s: sum(r.taken for r in found if r.source == s) for s in "ab"}
    assert total(kept) == total(mix_sources(docs).collect())
    assert len({r.n for r in kept}) == len(kept) and all((r.doc_id, r.text, r.source, r.n) == rows[r.n] for r in kept)
    assert sorted(map(str, with_mix(docs.repartition(3)).collect())) == sorted(map(str, kept))


def test_the_chain_learns_categories_it_has_not_seen_in_these_texts(spark):
    draw = random.Random(6)
    insult, threat = ["grobian", "lumpen"], ["zerhau", "zerhieb"]
    rows = []
    for k in range(900):
        kind = k % 3
        text = [f"wort{draw.randint(0, 300)}" for _ in range(30)]
        text += [draw.choice(insult)] * (kind > 0) + [draw.choice(threat)] * (kind > 1)
        draw.shuffle(text)
        rows.append((k, " ".join(text), int(kind > 0), int(kind > 1)))
    rows += [(1000, None, None, 1), (1001, "", 0, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, insult int, threat int")
    chain = fit_chain(table.select("doc_id", "text"), table.where("doc_id % 5 <> 0"), ["insult", "threat"])
    held_out = with_toxicity(table, chain).where("doc_id % 5 = 0 and doc_id < 900").collect()
    assert np.mean([(r.p_insult > 0.5) == r.insult for r in held_out]) > 0.97
    assert np.mean([(r.p_threat > 0.5) == r.threat for r in held_out]) > 0.97
    assert chain.models[1].chained[0] != 0
    assert with_toxicity(table, chain).count() == len(rows)
    nothing = fit_chain(table.select("doc_id", "text"), table.limit(0), ["insult"])
    assert {r.p_insult for r in with_toxicity(table, nothing).collect()} == {0.5}


def test_rules_find_a_planted_conjunction():
    draw = np.random.default_rng(7)
    values = {name: draw.random(4000) for name in ("a", "b", "c")}
    bad = (values["a"] > 0.7) & (values["b"] < 0.4) | (values["c"] > 0.95)
    rules = learn_rules({k: v[:3000] for k, v in values.items()}, bad[:3000])
    test = {k: v[3000:] for k, v in values.items()}
    found = np.any([r.covers(test) for r in rules], axis=0)
    assert (found == bad[3000:]).mean() > 0.98
    assert learn_rules(values, np.zeros(4000, bool)) == []


def test_archives_round_trip_with_revisits(spark):
    rows = [(1, "http://a/ b", "<p>é</p>"), (4, None, "same"), (2, "u", "same"), (2, "u", "same"), (9, "u", "same"),
            (5, "u", None), (6, "u", ""), (None, "u", "same"), (7, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = read_archives(write_archives(pages.repartition(3))).collect()
    assert all(r.problem is None for r in found)
    expected = [(str(k), len((h or "").encode()), payload_digest((h or "").encode()),
                 {4: 2, 9: 2, 6: 5}.get(k)) for k, _, h in rows]
    assert sorted(map(str, expected)) == sorted(
        str((str(r.page_id), r.payload_bytes, r.payload_digest, r.refers_to)) for r in found)
    assert {r.record_type for r in found if r.refers_to is None} == {"response"}
    assert {r.record_type for r in read_archives(write_archives(pages.where("html = 'same'"), least_bytes=5)).collect()} \
        == {"response"}
    assert read_archives(write_archives(pages.limit(0))).collect() == []


def test_salvage_recovers_records_after_damage():
    """The damage is made up: a flipped byte, junk, an uncompressed record, a cut end."""
    import gzip
    plain = [record(k, "u", f"page {k} ".encode() * 50, None, "2025-01-01T00:00:00Z") for k in range(6)]
    parts = [gzip.compress(x) for x in plain]
    broken = bytearray(parts[1])
    broken[len(broken) // 2] ^= 0xFF
    data = parts[0] + bytes(broken) + parts[2] + b"junk\x1f\x8b\x08junk" + plain[3] + parts[4] + parts[5][:-9]
    found = list(salvage(data))
    assert [f[2]["x-page-id"] for f in found if f[2]] == ["0", "2", "3", "4"]
    gaps = [data[a:b] for a, b, fields, _, reason in found if fields is None and reason]
    assert gaps == [bytes(broken), b"junk\x1f\x8b\x08junk", parts[5][:-9]]
    assert b"".join(data[a:b] for a, b, *_ in found) == data


def test_records_that_share_a_gzip_member():
    """Made-up archive compressed as a whole, with and without garbage between its records."""
    parts = [record(k, f"u{k}", f"page {k}".encode() * 9, None, "d") for k in range(4)]
    whole = gzip.compress(b"".join(parts))
    single = gzip.compress(record(9, "u9", b"last", None, "d"))
    found = list(salvage(whole + gzip.compress(b"") + single))
    assert [f[2]["x-page-id"] for f in found] == ["0", "1", "2", "3", "9"]
    assert {f[:2] for f in found[:4]} == {(0, len(whole))}
    damaged = gzip.compress(parts[0] + b"\x1f\x8b noise" + parts[1] + parts[2][:-30] + parts[3])
    found = list(salvage(b"junk" + damaged + single))
    assert [f[2] and f[2]["x-page-id"] for f in found] == [None, "0", None, "1", None, "3", "9"]
    assert found[0][:2] == (0, 4) and {f[:2] for f in found[1:6]} == {(4, 4 + len(damaged))}
    assert "no version line" in found[2][4] and str(len(parts[0])) in found[2][4]
    lost = gzip.compress(b"no record at all")
    assert [(f[0], f[1], f[2]) for f in salvage(lost)] == [(0, len(lost), None)]


def test_digests_of_other_writers(tmp_path, spark):
    payload = b"<p>text</p>"
    sha1, sha256 = hashlib.sha1(payload), hashlib.sha256(payload)
    own = payload_digest(payload)
    forms = [own, f"sha1:{own.lower()}", f"SHA-1:{sha1.hexdigest()}", f"sha1:{sha1.hexdigest().upper()}",
             f"sha256:{sha256.hexdigest()}", f"sha-256:{base64.b32encode(sha256.digest()).decode()}",
             "xxh3:0123456789abcdef", "sha1:of another length"]
    plain = record(1, "u", payload, None, "d")
    variants = [plain.replace(f"sha1:{own}".encode(), form.encode()) for form in forms]
    assert all(f[2] is not None for f in salvage(b"".join(variants)))
    for k, variant in enumerate(variants):
        (found,) = salvage(variant.replace(b"<p>text", b"<p>tent"))
        assert (found[2] is None) == (k < 6)
    (tmp_path / "a.warc").write_bytes(b"".join(variants))
    rows = read_archives(spark.createDataFrame([(f"file://{tmp_path}/a.warc",)], "path string")).collect()
    assert [r.payload_digest for r in rows] == [own] * 4 + forms[4:6] + forms[6:7] + forms[7:]


def test_notices_are_confirmed_by_their_telling_words(spark):
    texts = ["Some words. Released under the MIT License. More words.", "This is released under the MIT license",
             "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under the Foo License, version 9.",
             "This work is licensed under the GNU General Public License, version 2.", "nothing here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert {k: r.license for k, r in found.items()} == {0: "MIT", 1: "MIT", 2: "CC-BY-NC-4.0", 3: "CC-BY-4.0", 4: None,
                                                        5: "GPL-2.0"}
    assert found[0].differences == [] and found[1].differences == ["+this is"]
    assert all(texts[k][r.position:].startswith(r.block) for k, r in found.items())


def test_license_texts_and_headers_are_found_across_line_breaks(spark):
    known = {}
    for name, text in known_texts():
        known.setdefault(name, []).append(text)
    wrapped = lambda text, mark="": "\n".join(mark + line for line in textwrap.wrap(text, 60))
    texts = {  # made up for the test from known license texts
        1: ("/*\n" + wrapped("Foo " + known["GPL-3.0"][0], " * ") + "\n */\nint x;", ["GPL-3.0"]),
        2: ("Copyright 2020 Foo\n\n" + wrapped(known["BSD-2-Clause"][0]), ["BSD-2-Clause"]),
        3: (wrapped(known["BSD-3-Clause"][0].replace("the copyright holder", "Foo Inc.")), ["BSD-3-Clause"]),
        4: (wrapped(known["MIT"][0], "# ") + "\n\nCopyright Bar\n\n" + wrapped(known["ISC"][0]), ["MIT", "ISC"]),
        5: ("Distributed under GPLv3.", ["GPL-3.0"]),
        6: ("It may be used under the terms of the GNU Lesser\nGeneral Public License, version\n2.1, by all.", ["LGPL-2.1"]),
        7: (known["GPL-2.0"][1], ["GPL-2.0"]),
        8: (known["GPL-3.0"][0].replace("version 3", "version 9"), []),
        9: (known["MPL-2.0"][1] + known["LGPL-2.1"][1], ["MPL-2.0", "LGPL-2.1"]),
        10: ("Permission to enter was granted.", []),
    }
    docs = spark.createDataFrame([(k, text) for k, (text, _) in texts.items()], "doc_id long, text string")
    rows = sorted(scan_licenses(docs).collect(), key=lambda r: (r.doc_id, r.position))
    assert {k: [r.license for r in rows if r.doc_id == k and r.license] for k in texts} == \
        {k: names for k, (_, names) in texts.items()}
    assert all(texts[r.doc_id][0][r.position:].startswith(r.block) for r in rows)


def test_common_words_and_other_numbers_do_not_refuse_a_notice(spark):
    texts = {"Released by Foo under the MIT License.": ["MIT"],
             "By section 2 or 3, this is licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
             "Parts 2 and 3 by Bar are under the GNU General Public License, version 2.": ["GPL-2.0"],
             "Licensed under the MIT License and the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
             "Licensed under the Apache License, Version 3.": [None]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = scan_licenses(docs).collect()
    assert [[r.license for r in found if r.doc_id == k] for k in range(len(texts))] == list(texts.values())


def test_captures_meet_entries_that_were_active_then(spark):
    day = lambda n: datetime.datetime(2025, 1, n)
    changes = [("bad.org", "spam", day(5), True), ("bad.org", "spam", day(10), False), ("bad.org", "spam", day(20), True),
               ("ok.org/x", "scam", day(1), True), ("bad.org", None, day(1), True)]
    captures = [(1, "https://www.a.BAD.org:80/q?x", day(5)), (2, "http://bad.org", day(10)), (3, "http://bad.org", day(25)),
                (4, "http://notbad.org/", day(6)), (5, "http://ok.org/x/y#z", day(2)), (6, "http://ok.org/xy", day(2)),
                (7, None, day(2)), (8, "http://bad.org", None), (9, "nonsense", day(6)), (3, "http://bad.org", day(25))]
    found = listed_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                            spark.createDataFrame(changes, "entry string, category string, changed_at timestamp, "
                                                           "listed boolean")).collect()
    assert {r.page_id for r in found if r.blocked} == {1, 3, 5}
    assert sorted(r.page_id for r in found) == list(range(1, 10))
    assert {r.page_id: len(r.matches) for r in found if r.blocked} == {1: 1, 3: 1, 5: 1}
