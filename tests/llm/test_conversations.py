"""Repair and prefix trie of conversations against plain Python versions, on made-up turns with odd rows."""

import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bankmart.llm.prefixes import prefix_trie
from bankmart.llm.repair import BLOCK, Search, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"
BLANKS = " \t\n\x0b\x0c\r"


def place(row):
    """Stored order of a turn: NULL numbers first, ties by role and text."""
    _, turn, role, text = row
    return turn is not None, turn or 0, role or "", text or ""


def by_conversation(rows):
    found = defaultdict(list)
    for row in sorted(rows, key=place):
        found[row[0]].append(row)
    return found


def cheapest(turns):
    """Cost and ASCII-least edits by best-first search over (cost, edits); turns are (initial, fault)."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        wanted = "a" if last == "u" else "u"
        steps = [(3, "I", i, wanted)]
        if i < len(turns):
            initial, fault = turns[i]
            steps.append((4, "D", i + 1, last))
            if fault in "-t":
                more = 3 * (fault == "t")
                steps.append((3 + more, "R", i + 1, wanted))
                if initial == wanted or (initial == "s" and last == ""):
                    steps.append((more, "K", i + 1, initial))
        for more, edit, *state in steps:
            heapq.heappush(heap, (cost + more, edits + edit, *state))


def test_search_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(4)
    for case in range(1500):
        size = rng.randrange(7) if case % 30 else rng.randrange(2 * BLOCK, 3 * BLOCK)
        turns = [(rng.choice("suaua-"), rng.choice("----tbd")) for _ in range(size)]
        cost, edits = Search(turns).run()
        assert (cost, "".join(edit for edit, _ in edits)) == cheapest(turns), turns


def made_up_turns(seed=8):
    rng = random.Random(seed)
    rows = [(0, 1, None, None), (1, None, "user", "Hi."), (1, 5, "assistant", "Yes."), (2, 3, "system", " \t"), (3, 1, "user", "x" * 50_000)]
    for conv in range(4, 60):
        for turn in range(rng.choice([1, 2, 4, 6, 9])):
            if rng.random() < 0.9:
                role = rng.choice(["user", "assistant", "assistant", "system", "tool", ""]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
                row = (conv, turn, role, rng.choice(["Yes.", "No!", "Why?\n", "Then we", "", "\n "]))
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def faults(turns):
    seen, letters = set(), []
    for _, _, role, text in turns:
        body = (text or "").rstrip(BLANKS)
        key = (role or "", text or "")
        letters.append("b" if not body else "d" if key in seen else "-" if body[-1] in ".!?" else "t")
        seen.add(key)
    return letters


def test_repaired_conversations(spark):
    rows = made_up_turns()
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS).repartition(7)).collect()}
    assert set(found) == {row[0] for row in rows}
    for conv, turns in by_conversation(rows).items():
        got, letters = found[conv], faults(turns)
        numbers = {turn for _, turn, _, _ in turns if turn is not None}
        pairs = [(a[2] or "")[:1] + (b[2] or "")[:1] for a, b in zip(turns, turns[1:])]
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [got.blank, got.duplicate, got.truncated] == [letters.count(letter) for letter in "bdt"]
        assert got.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert (got.cost, got.edits) == cheapest([((role or "")[:1] or "-", fault) for (_, _, role, _), fault in zip(turns, letters)])
        # Kept turns are as they were, and the result alternates.
        old, new = iter(turns), iter(got.turns)
        for edit in got.edits:
            before = next(old) if edit != "I" else (None, None, None, "")
            if edit != "D":
                after = next(new)
                assert after.text == (before[3] or "") and (edit != "K" or after.role == before[2])
        roles = [turn.role[:1] for turn in got.turns]
        roles = roles[1:] if roles[:1] == ["s"] else roles
        assert roles == ["u", "a"] * (len(roles) // 2)


def trie(rows, others=()):
    """Every distinct beginning with its members, and sums over all that continue it."""
    paths = {conv: [(role or "", text or "") for _, _, role, text in turns] for conv, turns in by_conversation(rows).items()}
    paths |= {conv: [] for conv in others if conv not in paths}
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((own[0], len(node), members[node[:-1]][0] if node else -1, len(own), children.get(node, 0), leaves[node],
                   saved[node], str([conv for conv in own if len(paths[conv]) == len(node)])) for node, own in members.items())


@pytest.mark.parametrize("block", [1, 3, 4])
def test_prefix_trie(spark, block):
    rng = random.Random(3)
    rows = [(0, None, None, None), (0, None, "user", "é東"), (70, 1, "a", "b:c"), (71, 1, "a:b", "c")]
    for conv in range(1, 60):
        # Long common beginnings and exact copies.
        texts = ["A", "B", "A"] * 3 if conv % 3 == 0 else [rng.choice("AB") for _ in range(rng.randrange(1, 12))]
        rows += [(conv, turn, "user" if turn % 2 else "assistant", text * turn) for turn, text in enumerate(texts)]
    df = spark.createDataFrame(rows, TURNS).repartition(6)
    others = spark.createDataFrame([(5,), (98,), (99,), (None,)], "conv_id long")
    found = prefix_trie(df, others, block).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted((*tuple(r)[:-1], str(r.ends)) for r in found) == trie(rows, [5, 98, 99])


def test_odd_tables_of_conversations(spark):
    """Rows without an id, repeated rows, further columns with clashing names, and empty tables."""
    rows = [(None, 1, "user", "Hi.", 1), (None, 1, "user", "Hi.", 2), (1, 1, "user", "Hi.", 3)]
    df = spark.createDataFrame(rows, f"{TURNS}, edits int").withColumn("digest", F.lit(1)).withColumn("n", F.lit("x"))
    assert {r.conv_id: r.edits for r in repair_conversations(df).collect()} == {None: "KDI", 1: "KI"}
    assert [(r.conv_id, r.depth) for r in prefix_trie(df).orderBy("depth").collect()] == [(1, 0), (1, 1)]
    assert repair_conversations(df.limit(0)).count() == prefix_trie(df.limit(0)).count() == 0
    turnless = prefix_trie(df.limit(0), spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in turnless] == [(3, 0, None, 2, 0, 1, 0, [3, 4])]
