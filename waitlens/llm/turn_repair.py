"""Repair the turn structure of conversations with the fewest edits, and say which edits were made.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn. Each turn is kept, given
another role or deleted, and empty turns can be inserted. Blank turns and repeated ones must go; a turn whose text breaks off
may stay at a price. A conversation's edits, spelled K, R, D and I in order, are its audit.

The cheapest audit comes from a dynamic programme over the turns, with one best audit for each role that may come next.
Audits are linked nodes that share their beginnings. Every node knows its ancestors at distances 1, 2, 4, ... and a rolling
hash of its letters, so two audits of equal cost are compared at their first different letter, found by bisection. Equal
hashes are verified letter by letter.

Spark sorts each conversation's turns and streams them through one task; a turn is dropped once it is judged. The open nodes
are turned into plain letters every ``OPEN_TURNS`` turns, so a conversation of any length takes a few bytes a turn.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.session import stored

#: What is awaited: nothing yet, the first user turn after a system turn, an assistant turn, or a user turn after a pair.
START, AFTER_SYSTEM, AFTER_USER, AFTER_PAIR = range(4)
KEPT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_PAIR, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_PAIR}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
OPEN_TURNS = 4096
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
SPACES = " \t\n\v\f\r"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Edit:
    """One edit of an audit, linked to those before it; ``dropped`` turns after it had to be deleted."""

    __slots__ = ("up", "letter", "dropped", "depth", "hash", "root", "rank", "earlier")

    def __init__(self, before: Edit | None, letter: str = "", rank: int = 0, earlier: tuple[Edit, str] | None = None):
        self.letter, self.dropped, self.rank, self.earlier = letter, 0, rank, earlier
        self.up: list[Edit] = []
        if before is None:
            self.depth, self.hash, self.root = 0, 0, self
            return
        self.depth, self.root = before.depth + 1, before.root
        self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_PRIME
        ancestor, k = before, 0
        while True:
            self.up.append(ancestor)
            if k >= len(ancestor.up):
                return
            ancestor, k = ancestor.up[k], k + 1

    def at_depth(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def letters(self) -> str:
        """All letters since the root."""
        parts, node = [], self
        while node is not node.root:
            parts.append(node.letter + "D" * node.dropped)
            node = node.up[0]
        parts.append("D" * node.dropped)
        return "".join(reversed(parts))


def same_letters(a: Edit, b: Edit) -> bool:
    """Whether two edits of equal depth have the same letters up to them."""
    if a is b or a.hash != b.hash:
        return a is b
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the audit that ends in ``a`` sorts before that of ``b``.

    Turns that had to be deleted stand at the same places in both up to the first difference, so they don't count.
    """
    if a.root is not b.root:
        return a.root.rank < b.root.rank
    depth = min(a.depth, b.depth)
    x, y = a.at_depth(depth), b.at_depth(depth)
    if same_letters(x, y):
        return a.depth < b.depth
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and not same_letters(x.up[k], y.up[k]):
            x, y = x.up[k], y.up[k]
    return x.letter < y.letter


class Repair:
    """The best audit of the turns so far for each state: its cost and its last edit."""

    def __init__(self) -> None:
        self.best: list[tuple[int, Edit] | None] = [(0, Edit(None)), None, None, None]
        self.open = 0

    @staticmethod
    def offer(best: list, state: int, cost: int, before: Edit, letter: str) -> None:
        now = best[state]
        if now is None or cost < now[0]:
            best[state] = cost, Edit(before, letter)
        elif cost == now[0] and comes_first(edit := Edit(before, letter), now[1]):
            best[state] = cost, edit

    def insert(self) -> None:
        for state, then in ((START, AFTER_USER), (AFTER_SYSTEM, AFTER_USER), (AFTER_PAIR, AFTER_USER), (AFTER_USER, AFTER_PAIR)):
            if self.best[state]:
                cost, edit = self.best[state]
                self.offer(self.best, then, cost + INSERT_COST, edit, "I")

    def drop(self) -> None:
        """Take a turn that must be deleted. Insertions wait until after it, as D sorts before I."""
        for i, entry in enumerate(self.best):
            if entry:
                entry[1].dropped += 1
                self.best[i] = entry[0] + DELETE_COST, entry[1]

    def take(self, initial: str, truncated: bool) -> None:
        self.insert()
        then: list[tuple[int, Edit] | None] = [None] * 4
        extra = TRUNCATED_COST if truncated else 0
        for state, entry in enumerate(self.best):
            if entry:
                cost, edit = entry
                self.offer(then, state, cost + DELETE_COST, edit, "D")
                if (state, initial) in KEPT:
                    self.offer(then, KEPT[state, initial], cost + extra, edit, "K")
                self.offer(then, AFTER_PAIR if state == AFTER_USER else AFTER_USER, cost + REROLE_COST + extra, edit, "R")
        self.best, self.open = then, self.open + 1
        if self.open >= OPEN_TURNS:
            self.close()

    def close(self) -> None:
        """Replace the linked edits by their letters; the audits keep their order."""
        order = sorted((e[1] for e in self.best if e), key=functools.cmp_to_key(lambda a, b: -1 if comes_first(a, b) else 1))
        roots = {id(edit): Edit(None, rank=i, earlier=(edit.root, edit.letters())) for i, edit in enumerate(order)}
        self.best, self.open = [e and (e[0], roots[id(e[1])]) for e in self.best], 0

    def result(self) -> tuple[int, str]:
        """Cost and letters of the cheapest audit that leaves a sound conversation."""
        self.insert()
        ends = [e for e in (self.best[START], self.best[AFTER_PAIR]) if e]
        cost, edit = min(ends, key=functools.cmp_to_key(
            lambda a, b: a[0] - b[0] or (-1 if comes_first(a[1], b[1]) else 1)))
        parts, root = [edit.letters()], edit.root
        while root.earlier:
            root, letters = root.earlier
            parts.append(letters)
        return cost, "".join(reversed(parts))


def numbered(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the input, stored so that a rerun task sees the same places."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        F.col("text").cast("string"))
    return stored(rows.withColumn("place", F.monotonically_increasing_id()), "turns")


def audits(turns: DataFrame) -> DataFrame:
    """conv_id, the counts of faults, the cost of the repair and the ``audit`` of each conversation in ``numbered`` turns."""
    end = F.rtrim("text", F.lit(SPACES))
    text = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    firsts = (turns.groupBy("conv_id", "role", text.alias("text")).agg(F.min(F.struct("turn", "place"))["place"].alias("place"))
              .select("place", F.lit(True).alias("first")))
    marked = turns.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"),
                          (F.coalesce(end, F.lit("")) == "").alias("blank"),
                          (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated")).join(firsts, "place", "left")

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, current, state = ["conv_id", *COUNTS, "audit"], None, None

        def ended() -> pa.RecordBatch:
            cost, letters = state["repair"].result()
            low, high = state["low"], state["high"]
            gaps = 0 if low is None else high - low + 1 - state["turns"]
            row = [current[0], gaps, *[state[c] for c in COUNTS[1:-1]], cost, letters]
            return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if i == 7 else pa.int64()) for i, v in enumerate(row)],
                                              names=names)

        for batch in batches:
            for conv, turn, initial, blank, truncated, first in zip(*[c.to_pylist() for c in batch.columns]):
                if current != (conv,):
                    if current:
                        yield ended()
                    current = (conv,)
                    state = {"repair": Repair(), "low": None, "high": None, "turns": 0, "last": None,
                             **dict.fromkeys(COUNTS[1:-1], 0)}
                if turn is not None and turn != state["high"]:
                    state["low"] = turn if state["low"] is None else state["low"]
                    state["high"], state["turns"] = turn, state["turns"] + 1
                if state["last"] is not None and (state["last"], initial) not in (("s", "u"), ("u", "a"), ("a", "u")):
                    state["illegal"] += 1
                state["last"] = initial or ""
                fault = "blank" if blank else "duplicate" if not first else "truncated" if truncated else None
                if fault:
                    state[fault] += 1
                if fault in ("blank", "duplicate"):
                    state["repair"].drop()
                else:
                    state["repair"].take(initial, fault == "truncated")
        if current:
            yield ended()

    ordered = (marked.select("conv_id", "turn", "initial", "blank", "truncated", "first", "place").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "place").drop("place"))
    return ordered.mapInArrow(audit, "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string")


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The ``numbered`` turns after the edits of their ``audits``: conv_id, role and text, in order within each partition.

    A conversation lies whole in one partition.
    """
    heads = found.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                         F.lit(None).cast("long").alias("place"), F.lit(None).cast("string").alias("role"),
                         F.col("audit").alias("text"))
    rows = heads.union(turns.select("conv_id", F.lit(1), "turn", "place", "role", "text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state = None, "", 0, START

        def awaited(letter: str, initial: str = "") -> str:
            nonlocal state
            role = "assistant" if state == AFTER_USER else "user"
            state = KEPT[state, initial if letter == "K" else role[0]]
            return role

        def inserted() -> Iterator[tuple]:
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                at += 1
                yield conv, awaited("I"), ""

        def edited(batch: pa.RecordBatch) -> Iterator[tuple]:
            nonlocal conv, audit, at, state
            for next_conv, kind, role, text in zip(*batch.columns):
                if kind.as_py() == 0:
                    yield from inserted()
                    conv, audit, at, state = next_conv.as_py(), text.as_py(), 0, START
                    continue
                yield from inserted()
                letter, at = audit[at], at + 1
                if letter == "K":
                    awaited("K", role.as_py()[0])
                    yield conv, role.as_py(), text.as_py()
                elif letter == "R":
                    yield conv, awaited("R"), text.as_py()

        def as_batch(rows: Iterator[tuple]) -> pa.RecordBatch:
            ids, roles, texts = zip(*rows) if (rows := list(rows)) else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(roles, pa.string()),
                                               pa.array(texts, pa.string())], names=["conv_id", "role", "text"])

        for batch in batches:
            for start in range(0, len(batch), 1000):
                yield as_batch(edited(batch.slice(start, 1000)))
        yield as_batch(inserted())

    ordered = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "place")
               .select("conv_id", "kind", "role", "text"))
    return ordered.mapInArrow(apply, "conv_id long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of ``role:text`` lines of each conversation in ``repaired_turns``, read as a stream."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done: list[tuple] = []
            for next_conv, role, text in zip(*batch.columns):
                line = f"{role.as_py()}:{text.as_py()}".encode()
                if running is None or next_conv.as_py() != conv:
                    if running is not None:
                        done.append((conv, running.hexdigest()))
                    conv, running = next_conv.as_py(), hashlib.sha256(line)
                else:
                    running.update(b"\n" + line)
            yield pa.RecordBatch.from_pylist([{"conv_id": c, "repaired_sha256": d} for c, d in done], schema=schema)
        if running is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "repaired_sha256": running.hexdigest()}], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def audited_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are read by number, nulls first; turns that share a number stay in the order of the input. Null texts are blank, a
    null role can't be kept, other columns are ignored. ``conv_ids`` (conv_id) adds conversations without any turn; they have
    no faults, an empty audit and the digest of an empty text.
    """
    rows = numbered(turns)
    found = stored(audits(rows), "audits")
    named = (conv_ids if conv_ids is not None else found).select(F.col("conv_id").cast("long")).distinct()
    both = found.alias("f").join(digests(repaired_turns(rows, found)).alias("d"), F.expr("f.conv_id <=> d.conv_id"), "left").select(
        "f.*", "d.repaired_sha256")
    return named.alias("n").join(both.alias("b"), F.expr("n.conv_id <=> b.conv_id"), "left").select(
        "n.conv_id", *[F.coalesce(f"b.{c}", F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.coalesce("b.audit", F.lit("")).alias("audit"),
        F.coalesce("b.repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
