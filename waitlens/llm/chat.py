r"""Format reply trees as training conversations.

Messages that answer each other form trees. Self-joins that double their reach each time list every path from a root
to a leaf, so a thread of n messages takes log2(n) rounds. The paths of a tree are ranked by the mean score of their
messages, and the best are written out, each as one conversation:

    ### user
    the text</turn>
    ### assistant
    the text</turn>

Inside texts and roles a backslash is doubled, and one is put into every ``</`` and ``##``, so no text can open or close a
turn, and reading gives back every character. Loss spans mark the escaped texts of the assistant.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.session import stored

OPEN, CLOSE = "### ", "</turn>\n"
TURN = re.compile(r"### ((?:[^\\\n]|\\.)*)\n(.*?)</turn>\n", re.DOTALL)
LEARNED = "assistant"
SPANS = "array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    return re.sub("#(?=#)", r"#\\", text.replace("\\", "\\\\").replace("</", "<\\/"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation of these (role, text) turns, and the spans that count for the loss (code points)."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = OPEN + escape(role).replace("\n", "\\\n") + "\n", escape(text)
        if role == LEARNED:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a leaf to its root: tree_id, leaf, node_id and its height above the leaf.

    ``messages`` has tree_id, node_id and parent_id. A message whose parent is null or absent is a root.
    """
    links = messages.select("tree_id", "node_id", F.col("parent_id").alias("above"))
    known = messages.select("tree_id", F.col("node_id").alias("above")).distinct()
    jump = stored(links.join(known, ["tree_id", "above"]).select("tree_id", "node_id", "above").distinct(), "reply-links")
    answered = jump.select("tree_id", F.col("above").alias("node_id")).distinct()
    paths = (links.select("tree_id", "node_id").distinct().join(answered, ["tree_id", "node_id"], "left_anti")
             .select("tree_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).cast("long").alias("height")))
    longest = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while not jump.isEmpty():
        if step > longest:
            raise ValueError("some messages answer each other in a circle")
        higher = paths.join(jump, ["tree_id", "node_id"]).select("tree_id", "leaf", F.col("above").alias("node_id"),
                                                                (F.col("height") + step).alias("height"))
        paths = stored(paths.union(higher), "reply-paths")
        onward = jump.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("next"))
        jump = stored(jump.join(onward, ["tree_id", "above"]).select("tree_id", "node_id", F.col("next").alias("above")),
                      "reply-links")
        step *= 2
    return paths


def single_messages(messages: DataFrame) -> DataFrame:
    """One row for each tree_id and node_id: the one with the highest score, then the greatest parent_id, role and text."""
    fields = ["score", "parent_id", "role", "text"]
    return (messages.groupBy("tree_id", "node_id").agg(F.max(F.struct(*fields)).alias("said"))
            .select("tree_id", "node_id", *[F.col(f"said.{c}").alias(c) for c in fields]))


def format_replies(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each tree as conversations: tree_id, leaf, score, text and loss_spans.

    ``messages`` has tree_id and node_id (not null), parent_id, role, text and score. Null roles and texts are empty,
    a null score is zero. Ties between paths go to the smaller leaf. A message that came more than once is said once, as
    ``single_messages`` chooses it.
    """
    return format_single_replies(stored(single_messages(messages), "reply-messages"), branches)


def format_single_replies(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The same for messages whose node ids are known to be unique within their tree."""
    said = messages.select("tree_id", "node_id", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = reply_paths(messages)
    scored = (paths.join(said.select("tree_id", "node_id", "score"), ["tree_id", "node_id"])
              .groupBy("tree_id", "leaf").agg(F.avg("score").alias("score")))
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")))
    chosen = paths.join(best.where(F.col("place") <= branches).drop("place"), ["tree_id", "leaf"])
    whole = (chosen.join(said.drop("score"), ["tree_id", "node_id"]).groupBy("tree_id", "leaf", "score")
             .agg(F.sort_array(F.collect_list(F.struct("height", "role", "text")), asc=False).alias("turns")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column(3)]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in done],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([t for t, _ in done], pa.string()), spans],
                                             names=["tree_id", "leaf", "score", "text", "loss_spans"])

    return whole.mapInArrow(write, f"tree_id string, leaf long, score double, text string, loss_spans {SPANS}")


def thread_messages(turns: DataFrame) -> DataFrame:
    """Conversations by turn (conv_id, turn, role, text) as reply trees, each row answering the one before it.

    Rows of one turn follow each other by role and text. Rows without a conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.withColumn("node_id", F.row_number().over(order).cast("long"))
            .select(F.coalesce(F.col("conv_id").cast("string"), F.lit("none")).alias("tree_id"), "node_id",
                    F.expr("nullif(node_id - 1, 0)").alias("parent_id"), "role", "text", F.lit(1.0).alias("score")))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations, write them, read them back, and give digests of the turns and the learned text."""
    written = stored(format_single_replies(thread_messages(turns)), "conversations")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns, learned = read_turns(row["text"]), "".join(
                    unescape(row["text"][s["start"]:s["end"]]) for s in row["loss_spans"])
                rows.append((None if row["tree_id"] == "none" else int(row["tree_id"]), len(turns),
                             digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), digest(learned),
                             len(row["text"])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in map(list, zip(*rows))],
                                                 schema=pa.schema([(n, pa.int64() if t == "long" else pa.string())
                                                                   for n, t in map(str.split, columns)]))

    columns = ["conv_id long", "n_turns long", "turns_sha256 string", "loss_chars long", "loss_sha256 string",
               "formatted_chars long"]
    return written.select("tree_id", "text", "loss_spans").mapInArrow(read, ", ".join(columns))
