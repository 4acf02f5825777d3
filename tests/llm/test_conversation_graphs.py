"""Repair and prefix trie of conversations against plain searches.

All chat turns in this file are made up for the tests.
"""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict

import pytest

from matchframe.llm import dialogue_repair, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(word):
    """Searches all edits by rising cost, and among equal costs in ASCII order."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(word) and SOUND.fullmatch(roles):
            return cost, edits
        if (state := (at, roles[-1:])) in seen:
            continue
        seen.add(state)
        turn = "a" if roles[-1:] == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", at, roles + turn))
        if at < len(word):
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if (mark := word[at]) != "x":
                cut_off, role = 3 * mark.isupper(), mark.lower()
                heapq.heappush(heap, (cost + cut_off + 3, edits + "R", at + 1, roles + turn))
                if role == turn or (role == "s" and not roles):
                    heapq.heappush(heap, (cost + cut_off, edits + "K", at + 1, roles + role))


def test_edits_are_the_cheapest():
    deal = random.Random(11)
    words = {"".join(deal.choices("suaoSUAOx", k=deal.randint(0, 12))) for _ in range(4000)}
    words = sorted(words, key=lambda w: w[::-1])
    assert dict(zip(words, dialogue_repair.cheapest_edits(iter(words)))) == {w: cheapest(w) for w in words}


def test_words_that_end_alike_share_nodes(monkeypatch):
    made = []
    node = dialogue_repair.node
    monkeypatch.setattr(dialogue_repair, "node", lambda mark, rest: made.append(mark) or node(mark, rest))
    ending = "ua" * 500
    words = sorted((start + ending for start in ("", "s", "u", "x", "a")), key=lambda w: w[::-1])
    assert len(list(dialogue_repair.cheapest_edits(iter(words)))) == 5
    assert len(made) == len(ending) + 4


ODD = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "assistant", "Well, "),
    (3, None, None, None), (3, None, "tool", "7"),
    (4, 5, "assistant", "Bye!"),
    (None, 1, "user", "No conversation."),
    (5, 1, "user", " \t\n"),
]


def test_repair_of_odd_rows(spark):
    rows = spark.createDataFrame(ODD, SCHEMA).selectExpr("*", "'x' AS audit", "'y' AS marks", "0 AS place")
    ids = spark.createDataFrame([(6,), (1,), (None,)], "conv_id long")
    report, repaired = dialogue_repair.repair(rows, ids.unionByName(rows.select("conv_id")))
    assert {tuple(r) for r in report.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 3, 0, 1, 1, 1, 7, "KDK"),
        (3, 0, 1, 0, 1, 1, 8, "DD"),
        (4, 0, 0, 0, 0, 0, 3, "IK"),
        (5, 0, 1, 0, 0, 0, 4, "D"),
        (6, 0, 0, 0, 0, 0, 0, ""),
    }
    turns = defaultdict(list)
    for r in sorted(repaired.collect()):
        turns[r.conv_id].append((r.turn, r.role, r.text))
    assert turns == {
        1: [(1, "system", "Be brief."), (2, "user", "Hi."), (3, "assistant", "Hello.")],
        2: [(1, "user", "Hi."), (2, "assistant", "Well, ")],
        4: [(1, "user", ""), (2, "assistant", "Bye!")],
    }
    assert [t.count() for t in dialogue_repair.repair(rows.limit(0))] == [0, 0]


def trie(conversations):
    """Nodes and ends by plain dictionaries."""
    members, children, ends = defaultdict(list), defaultdict(set), {}
    for c in sorted(conversations):
        turns = conversations[c]
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    below, rows = {}, set()
    for path in sorted(members, key=len, reverse=True):
        ids, inner = members[path], [below[c] for c in children[path]]
        length = len(path[-1][1]) if path else 0
        below[path] = sum(n for n, _ in inner) or 1, sum(s for _, s in inner) + (len(ids) - 1) * length
        parent = members[path[:-1]][0] if path else None
        rows.add((ids[0], len(path), parent, len(ids), len(inner), *below[path]))
        if end := [c for c in ids if len(conversations[c]) == len(path)]:
            ends[ids[0], len(path)] = end
    return rows, ends


@pytest.mark.parametrize("shard_bits, band_bits", [(12, 6), (2, 1)])
def test_trie(spark, shard_bits, band_bits):
    deal = random.Random(7)
    # few different turns, so that many beginnings are shared; one long conversation, one without turns
    conversations = {c: tuple((deal.choice("ua"), deal.choice(["", "x", "yes"])) for _ in range(deal.randint(1, 6))) for c in range(-20, 40)}
    conversations |= {c: (("u", "all the same"),) * 3 for c in range(50, 80)}
    conversations |= {90: (("u", "all the same"),) * 150, 91: ()}
    rows = [(c, t, r or None, x or None) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 0, "u", "left out")]
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS depth", "'y' AS ends", "0 AS digest")
    nodes, ends = prefix_trie.prefix_trie(table, ids, shard_bits, band_bits)
    found = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r.part):
        found[r.conv_id, r.depth] += r.ends
    assert ({tuple(r) for r in nodes.collect()}, found) == trie(conversations)


def test_empty_trie(spark):
    assert [t.count() for t in prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))] == [0, 0]
