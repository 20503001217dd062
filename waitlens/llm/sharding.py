"""Assign rows to shards with a consistent-hash ring of bounded loads.

The ring is a circle of equal arcs. Every shard owns many virtual nodes on it, and an arc belongs to the first node
clockwise. A row goes to the shard of the arc that its hash falls into; rows that overflow a full shard continue
clockwise to the next shard with room. The shards' capacities add up to the number of rows, so counts differ by one at
most, while a new shard moves few rows.

The ring is planned from one row count per arc, a table whose size no data can change. The plan is a list of rank
ranges that the rows are joined to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.session import stored

ARC_BITS = 12
#: Exact copies of one row that stay together; more are spread over the ring.
COPIES_TOGETHER = 10_000
PLAN = "arc int, first long, until long, shard int, slot long"


def arc_owners(shards: int, nodes: int) -> list[int]:
    """The shard of each arc: that of the first virtual node clockwise. A new shard takes arcs only for itself."""
    def place(shard: int, node: int) -> tuple[int, int]:
        digest = hashlib.sha256(f"{shard}/{node}".encode()).digest()
        return int.from_bytes(digest[:4], "big") >> (32 - ARC_BITS), int.from_bytes(digest[4:12], "big")

    first: dict[int, tuple[int, int]] = {}
    for shard in range(shards):
        for node in range(nodes):
            arc, order = place(shard, node)
            first[arc] = min(first.get(arc, (order, shard)), (order, shard))
    owner = first[min(first)][1]
    owners = [0] * (1 << ARC_BITS)
    for arc in reversed(range(1 << ARC_BITS)):
        owner = owners[arc] = first[arc][1] if arc in first else owner
    return owners


def plan_ring(owners: list[int], loads: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Send the rows of each arc, by rank, to its owner or on clockwise: (arc, first, until, shard, slot of the first)."""
    total = sum(loads.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, plan = [0] * shards, []

    def take(arc: int, first: int, shard: int) -> int:
        until = min(loads[arc], first + room[shard] - used[shard])
        if until > first:
            plan.append((arc, first, until, shard, used[shard]))
            used[shard] += until - first
        return until

    placed = {arc: take(arc, 0, owners[arc]) for arc in sorted(loads)}  # a shard's own rows come before overflow
    for arc, first in placed.items():
        step = arc
        while first < loads[arc]:
            step = (step + 1) % len(owners)
            first = take(arc, first, owners[step])
    return plan


def assign_shards(docs: DataFrame, shards: int, nodes: int = 64) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text): doc_id, size, text_crc32, shard, slot.

    The size is the UTF-8 length plus one; a null text has none. A row's place on the ring comes from its id and its
    text's length and checksum, so that a repeated or null id does not load one shard. Exact copies of a row are
    counted before anything is sorted, and each gets a slot of its own.
    """
    spark, order = docs.sparkSession, ["point", "doc_id", "size", "text_crc32", "part"]
    groups = (docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                          F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
              .groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
              .withColumn("part", F.explode(F.expr(f"sequence(0, (copies - 1) div {COPIES_TOGETHER})")))
              .withColumn("copies", F.expr(f"least({COPIES_TOGETHER}, copies - part * {COPIES_TOGETHER})"))
              .withColumn("point", F.xxhash64("doc_id", "size", "text_crc32", "part"))
              .withColumn("arc", F.shiftrightunsigned("point", 64 - ARC_BITS).cast("int")))
    groups = stored(groups, "ring-rows")
    loads = {r["arc"]: r["rows"] for r in groups.groupBy("arc").agg(F.sum("copies").alias("rows")).collect()}
    plan = spark.createDataFrame(plan_ring(arc_owners(shards, nodes), loads, shards), PLAN)
    ranked = (groups.withColumn("end", F.sum("copies").over(Window.partitionBy("arc").orderBy(*order)
                                                           .rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("begin", F.col("end") - F.col("copies")))
    placed = ranked.join(plan, "arc").where("begin < until and end > first")
    return placed.select("doc_id", "size", "text_crc32", "shard", F.explode(F.expr(
        "sequence(slot + greatest(begin, first) - first, slot + least(end, until) - first - 1)")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of ``documents`` whose row counts differ by one at most."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return assign_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
