"""Conversation repair against an exhaustive search over all edits."""

import hashlib
import itertools
import random
import re

import pytest

from waitlens.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
FORCED = ("blank", "duplicate")


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        end = (text or "").rstrip(" \t\n\v\f\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, audit and repaired turns: Dijkstra over whole audits, by cost and then by letters."""
    found, best = faults(turns), None
    layer = {("", ()): 0}
    for row in range(len(turns) + 1):
        for n in range(2):  # up to two insertions in a row are ever of use
            for (audit, kept), cost in list(layer.items()):
                for role in ("user", "assistant"):
                    layer.setdefault((audit + "I", (*kept, (role, ""))), cost + 5)
        if row == len(turns):
            break
        role, text = turns[row]
        then = {}
        for (audit, kept), cost in layer.items():
            then[audit + "D", kept] = cost + 2
            if found[row] not in FORCED:
                extra = 5 if found[row] else 0
                then[audit + "K", (*kept, (role, text))] = cost + extra
                for new in ("user", "assistant"):
                    then.setdefault((audit + "R", (*kept, (new, text))), cost + extra + 1)
        # Beginnings that no sound conversation has are of no use.
        layer = {k: v for k, v in then.items() if re.fullmatch("s?(ua)*u?", "".join((r or " ")[:1] for r, _ in k[1]))}
    for (audit, kept), cost in layer.items():
        if re.fullmatch("(s?(ua)+)?", "".join((r or " ")[:1] for r, _ in kept)):
            best = min(best or (cost, audit, kept), (cost, audit, kept))
    return best


def drawn(seed, n):
    draw = random.Random(seed)
    # Made-up turns: few different texts, so that blanks, repeats and cut texts are common.
    return [(draw.choice(["user", "assistant", "system", "tool", "user", "assistant"]),
             draw.choice(["", " ", "yes.", "no", "why?", f"{draw.random()}.", f"{draw.random()}"])) for _ in range(n)]


@pytest.mark.parametrize("open_turns", [1, 4096])
def test_equals_exhaustive_search(spark, monkeypatch, open_turns):
    monkeypatch.setattr(turn_repair, "OPEN_TURNS", open_turns)
    talks = {i: drawn(i, i % 6) for i in range(120)}
    rows = [(c, t, role, text, None) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    if open_turns == 1:  # tasks run in other processes, so the short setting is tried here
        for turns in talks.values():
            repair = turn_repair.Repair()
            for (role, _), fault in zip(turns, faults(turns)):
                repair.drop() if fault in FORCED else repair.take(role[0], fault == "truncated")
            assert repair.result() == cheapest(turns)[:2]
        return
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.audited_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert set(got) == set(talks)
    for c, turns in talks.items():
        cost, audit, kept = cheapest(turns)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, audit, digest)
        found = faults(turns)
        assert (got[c].blank, got[c].duplicate, got[c].truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        pairs = [a[0][0] + b[0][0] for a, b in itertools.pairwise(turns)]
        assert got[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_long_conversations_and_colliding_hashes(monkeypatch):
    turns = [("u", False)] * 500 + [("a", True)] * 40 + [("t", False)] * 31

    def audit():
        repair = turn_repair.Repair()
        for turn in turns:
            repair.take(*turn)
        return repair.result()

    want = audit()
    monkeypatch.setattr(turn_repair, "OPEN_TURNS", 7)
    assert audit() == want
    monkeypatch.setattr(turn_repair, "HASH_PRIME", 3)
    assert audit() == want


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 5, "user", "Hi.", "x"), (1, 8, "assistant", "Yes.", "x"), (None, 1, "user", "Hi.", "x"),
            (None, 2, "assistant", "Yes.", "x"), (2, None, "user", None, "x")]
    got = {r.conv_id: r for r in turn_repair.audited_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (r.gaps, r.blank, r.cost, r.audit) for k, r in got.items()} == {
        1: (2, 1, 2, "DKK"), None: (0, 0, 0, "KK"), 2: (0, 1, 2, "D")}
    assert got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert turn_repair.audited_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
