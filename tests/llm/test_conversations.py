"""Repair and prefix trie of conversations, against brute force. All chat turns here are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from basketeer.llm import prefix_trie as trie
from basketeer.llm.prefix_trie import prefix_trie
from basketeer.llm.repair import cheapest_edits, repair_conversations

CLASHING = "conv_id long, turn long, role string, text string, depth int, size string, audit int, head string"


def turns(spark, rows):
    return spark.createDataFrame([(*row, 1, "s", 2, "h") for row in rows], CLASHING).repartition(3)


def cheapest_by_trying(faults):
    """Every edit string in the order of cost and letters, until one gives sound roles."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(faults) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if at < len(faults):
            extra = 5 if faults[at].isupper() else 0
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if faults[at] != "-":
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + faults[at].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 1 + extra, audit + "R", at + 1, roles + role))
        if audit.count("I") < 2:
            for role in "ua":
                heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))


def test_edits_are_the_cheapest_and_first_of_their_kind():
    rng = random.Random(3)
    for _ in range(300):
        faults = "".join(rng.choices("suaxUAXS-uaua", k=rng.randint(0, 6)))
        assert cheapest_edits(faults) == cheapest_by_trying(faults), faults


def test_long_conversations_are_repaired_in_one_go():
    assert cheapest_edits("ua" * 10_000) == (0, "K" * 20_000)
    assert cheapest_edits("uua" * 5_000)[0] == 7_500  # three other roles make six turns alternate


def test_repair_counts_faults_and_rewrites_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
            (2, 3, "user", "What"), (2, 0, "assistant", "Yes."), (2, 5, "user", "\t "), (2, 5, "user", "Why?"),
            (2, 9, "user", "Why?"), (3, None, None, None), (4, None, "tool", "Done."), (None, 1, "user", "Lost.")]
    found = {r["conv_id"]: r.asDict(recursive=True) for r in repair_conversations(turns(spark, rows)).collect()}
    assert found.keys() == {1, 2, 3, 4}
    assert (found[1]["cost"], found[1]["audit"], found[1]["illegal"]) == (0, "KKK", 0)
    second = found[2]
    assert [second[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [6, 1, 1, 1, 3]
    assert (second["cost"], second["audit"]) == (cheapest_by_trying("aU-u-"))
    assert found[3]["audit"] == "D" and found[3]["repaired"] == [] and found[3]["gaps"] == 0
    assert found[4]["audit"] == "D" and found[4]["cost"] == 2
    both = repair_conversations(turns(spark, [(1, 1, "user", "A."), (1, 2, "user", "B.")])).first()
    assert both["audit"] == "KR" and [tuple(t) for t in both["repaired"]] == [("user", "A."), ("assistant", "B.")]
    assert repair_conversations(turns(spark, rows).limit(0)).collect() == []


def trie_by_sorting(rows, forks):
    """The same nodes from rebuilt conversations."""
    own = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(ts, key=lambda t: t[0])] for c, ts in own.items()}
    built = {c: own.get(forks.get(c, (0, 0))[0], [])[:forks.get(c, (0, 0))[1]] + ts[forks.get(c, (0, 0))[1]:]
             for c, ts in own.items()}
    members = {}
    for c, ts in built.items():
        for d in range(len(ts) + 1):
            members.setdefault(tuple(ts[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        childless = [n for n in subtree if not any(len(m) == len(n) + 1 and m[:-1] == n for m in subtree)]
        ends = ",".join(str(c) for c in sorted(convs) if len(built[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in subtree), len(childless),
                 sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("weak", [False, True])
def test_trie_equals_the_one_of_rebuilt_conversations(spark, monkeypatch, weak):
    rng = random.Random(5)
    rows = [(c, None if n == 0 else n, rng.choice(["user", "assistant", None]), rng.choice(["a", "bé", "", None, "a"]))
            for c in range(1, 60) for n in range(rng.randint(1, 5))]
    forks = {c: (rng.choice([c - c % 5, 400, c]), rng.randint(0, 6)) for c in range(1, 60, 2)}
    if weak:  # zero forgets all turns but the last, so that different prefixes meet at first
        strong = trie._multipliers
        monkeypatch.setattr(trie, "_multipliers", lambda attempt: strong(attempt) if attempt else (0, 0))
    given = spark.createDataFrame([(c, *f) for c, f in forks.items()], "conv_id long, base_id long, head_turns int")
    found = prefix_trie(turns(spark, rows), given).collect()
    assert {tuple(r) for r in found} == trie_by_sorting(rows, forks)
    assert len(found) == len({tuple(r) for r in found})


def test_trie_of_odd_conversations(spark):
    assert prefix_trie(turns(spark, []).limit(0)).collect() == []
    rows = [(9, 1, "user", "x" * 100_000), (9, 1, "user", "x" * 100_000), (7, 1, "user", "x" * 100_000), (None, 1, "a", "b")]
    assert {tuple(r) for r in prefix_trie(turns(spark, rows)).collect()} == trie_by_sorting(rows[:3], {})
