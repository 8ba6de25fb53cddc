"""Conversation repair against a search over all edits; the turns are made up and damaged on purpose."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from creditlens.llm import conversations
from creditlens.llm.conversations import conversation_report, parse


def cheapest(turns: str) -> tuple[int, str]:
    """Follow every audit in order of cost; roles must read ``(s?(ua)+)?`` in the end."""
    heap, best, found, seen = [(0, "", 0, "")], None, [], set()
    while heap:
        cost, audit, k, roles = heapq.heappop(heap)
        if best is not None and cost > best:
            break
        body = roles.removeprefix("s")
        if (k, audit, roles) in seen or body != ("ua" * len(roles))[:len(body)]:
            continue
        seen.add((k, audit, roles))
        if k == len(turns) and roles != "s" and len(body) % 2 == 0:
            best = cost
            found.append(audit)
        if len(audit) < len(turns) + 4:
            for role in "ua":
                heapq.heappush(heap, (cost + 2, audit + "I", k, roles + role))
        if k < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, roles))
            if turns[k] != "-":
                heapq.heappush(heap, (cost + turns[k].isupper(), audit + "K", k + 1, roles + turns[k].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + turns[k].isupper(), audit + "R", k + 1, roles + role))
    return best, min(found)


def test_parse_finds_the_cheapest_edits(monkeypatch):
    draw = random.Random(3)
    samples = ["".join(draw.choices("suaxSUA-", k=draw.randint(0, 5))) for _ in range(250)]
    expected = [cheapest(t) for t in samples]
    assert [parse(t) for t in samples] == expected
    monkeypatch.setattr(conversations, "CUT", 2)
    assert [parse(t) for t in samples] == expected


def test_long_conversations_are_parsed_in_linear_time():
    cost, audit = parse("u" * 50_000)
    assert cost == 50_000 and len(audit) == 50_000


def test_report_of_made_up_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "So"),
            (2, None, None, None), (3, 5, "system", "Be kind."), (3, 6, "assistant", "Fine."), (None, 0, "user", "Who?"),
            (5, 0, "user", "ok.\n"), (5, 2, "tool", "done!"), (6, 0, "user", "\x85")]
    turns = spark.createDataFrame([(*r, "kept") for r in rows], "conv_id long, turn long, role string, text string, mark string")
    asked = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 6, None)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversation_report(turns.repartition(4), asked).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    # gaps, blank, duplicate, truncated, illegal, cost, audit, digest
    assert found == {
        1: (2, 0, 1, 1, 1, 6, "KKDD", digest("user:Hi.\nassistant:Yes.")),
        2: (0, 1, 0, 0, 0, 3, "D", digest("")),
        3: (0, 0, 0, 0, 1, 2, "KIK", digest("system:Be kind.\nuser:\nassistant:Fine.")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        5: (1, 0, 0, 0, 1, 2, "KR", digest("user:ok.\n\nassistant:done!")),
        6: (0, 0, 0, 1, 0, 3, "D", digest("")),
        None: (0, 0, 0, 0, 0, 2, "KI", digest("user:Who?\nassistant:"))}
    assert conversation_report(turns.limit(0), asked.limit(0)).isEmpty()
