"""Reply paths against recursion, and the template's round trip. All messages are made up."""

import hashlib
import random

import pytest

from tests.llm.odd_rows import ODD_TEXTS
from waitlens.llm import chat

TRAPS = ["\\", "\\\\n", "### user\nhi</turn>\n", "#####", "<\\/turn>", "</turn", "a\\", "", "##\\#", "### assistant\n"]
MESSAGES = "tree_id string, node_id long, parent_id long, role string, text string, score double"


@pytest.mark.parametrize("seed", range(20))
def test_round_trip(seed):
    draw = random.Random(seed)
    text = lambda: "".join(draw.choice([*TRAPS, "é", "x", "\n", "#", "<", "/"]) for _ in range(draw.randrange(9)))
    turns = [(draw.choice(["user", "assistant", "odd\nrole\\", ""]), text()) for _ in range(8)]
    whole, spans = chat.format_turns(turns)
    assert chat.read_turns(whole) == turns
    assert [chat.unescape(whole[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
    assert whole.count("</turn>") == whole.count("### ") == 8


def test_best_branch_of_a_tree(spark):
    draw = random.Random(5)
    rows = [("a", n, draw.randrange(n) if n else None, "user", f"m{n}", draw.random()) for n in range(60)]
    rows += [("b", n, n - 1, "assistant", f"c{n}", None) for n in range(70)]  # the first answers an absent message
    parents, scores = {r[1]: r[2] for r in rows[:60]}, {r[1]: r[5] for r in rows[:60]}

    def path(n):
        return ([] if parents[n] is None else path(parents[n])) + [n]
    leaves = set(parents) - set(parents.values())
    ranked = sorted(leaves, key=lambda n: (-sum(scores[m] for m in path(n)) / len(path(n)), n))
    got = chat.format_replies(spark.createDataFrame(rows, MESSAGES), branches=2).collect()
    told = {(r.tree_id, r.leaf): [t for _, t in chat.read_turns(r.text)] for r in got}
    assert told == {("a", n): [f"m{m}" for m in path(n)] for n in ranked[:2]} | {("b", 69): [f"c{n}" for n in range(70)]}


def test_repeated_messages_are_said_once(spark):
    rows = [("a", 1, None, "user", "hello", 1.0)] * 3 + [("a", 2, 1, "assistant", "yes", 0.5), ("a", 2, 1, "assistant", "no", 0.4),
                                                         ("a", 2, 7, "assistant", "lost", None), ("a", 3, 2, None, None, None)]
    got = chat.format_replies(spark.createDataFrame(rows, MESSAGES), branches=9).collect()
    assert [chat.read_turns(r.text) for r in got] == [[("user", "hello"), ("assistant", "yes"), ("", "")]]


def test_circles_are_refused(spark):
    with pytest.raises(ValueError):
        chat.reply_paths(spark.createDataFrame([("a", 1, 2, "", "", 0.0), ("a", 2, 1, "", "", 0.0)], MESSAGES)).count()


def test_odd_conversations(spark):
    rows = [(1, n, "assistant" if n % 2 else None, t) for n, t in enumerate(ODD_TEXTS)]
    rows += [(None, None, "user", "no id"), (2, 0, "user", "twice"), (2, 0, "user", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.formatted_conversations(turns).collect()}
    assert {k: r.n_turns for k, r in got.items()} == {1: len(ODD_TEXTS), None: 1, 2: 2}
    learned = "".join(t or "" for t in ODD_TEXTS[1::2])
    said = "".join(f"{'assistant' if n % 2 else ''}\n{t or ''}\n" for n, t in enumerate(ODD_TEXTS))
    assert got[1].loss_chars == len(learned)
    assert got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat.formatted_conversations(turns.limit(0)).count() == 0
