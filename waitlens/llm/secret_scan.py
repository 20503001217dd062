"""Find credentials in every version of every document, scanning each text once.

Texts are addressed by their SHA-256. A ledger on shared storage records which rule versions have scanned which
text and what they found. A run looks up the ledger, scans only the pairs of text and rule version that it lacks, and
joins all findings back to every path that holds the text. Copies, unchanged versions and unchanged rules cost no
scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.rows import set_aside
from waitlens.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the fewest characters of the group that holds the secret itself."""

    kind: str
    pattern: str
    group: int
    shortest: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Leftmost matches that do not overlap, less those whose secret is too short."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.shortest:
                yield match.span()


ASSIGNMENT = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                  2, 6)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 0, 20)
HEX_KEY = Rule("hex", r"[0-9a-f]+", 0, 24)
RULES = (ASSIGNMENT, ACCESS_KEY, HEX_KEY)

FINDING = "struct<rule:string,start:long,end:long>"
LEDGER = f"blob binary, rules array<string>, findings array<{FINDING}>"


def faster(rule: Rule) -> Callable[[str], Iterator[tuple[int, int]]]:
    """The rule's spans, with runs of one character class that are too short skipped inside the pattern."""
    if rule.group == 0 and rule.pattern.endswith("]+") and rule.pattern.startswith("["):
        return Rule(rule.kind, f"{rule.pattern[:-1]}{{{rule.shortest},}}", 0, rule.shortest).spans
    return rule.spans


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """What earlier runs scanned and found, or None before the first run."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_new(texts: DataFrame, ledger: str, rules: Sequence[Rule]) -> None:
    """Scan the texts (blob, text) that lack some of ``rules`` in the ledger, and append what was scanned and found."""
    wanted = F.array(*[F.lit(r.key) for r in rules])
    seen = read_ledger(texts.sparkSession, ledger)
    if seen is None:
        todo = texts.withColumn("rules", wanted)
    else:
        done = seen.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
        todo = (texts.join(done, "blob", "left")
                .withColumn("rules", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
                .where(F.size("rules") > 0))
    # The partial aggregate leaves one copy of each text per task before anything is shuffled.
    once = todo.groupBy("blob").agg(F.first("text").alias("text"), F.first("rules").alias("rules"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = {r.key: faster(r) for r in rules}
        for batch in batches:
            found = []
            for text, keys in zip(batch.column(1), batch.column(2)):
                whole = text.as_py() or ""
                found.append([{"rule": k, "start": a, "end": b} for k in keys.as_py() for a, b in spans[k](whole)])
            kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, kind)],
                                             names=["blob", "rules", "findings"])

    once.mapInArrow(scan, LEDGER).write.mode("append").parquet(ledger)


def findings_by_path(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``versions`` (any columns, with ``text``) and add ``findings`` to each row.

    ``findings`` is an array of rule key, start and end (code points, end exclusive), in the order of start and then
    of the rules. A null text has none. Repeated rows each keep theirs.
    """
    keyed = versions.withColumn("__blob", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    scan_new(keyed.where("length(text) > 0").select(F.col("__blob").alias("blob"), "text"), ledger, rules)
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    hits = (read_ledger(versions.sparkSession, ledger).where(F.size("findings") > 0)
            .select(F.col("blob").alias("__blob"), F.explode("findings").alias("f"))
            .where(F.col("f.rule").isin([r.key for r in rules])).distinct()
            .groupBy("__blob").agg(F.array_sort(F.collect_list(F.struct(
                F.col("f.start"), order[F.col("f.rule")].alias("place"), F.col("f.end"), F.col("f.rule")))).alias("__found")))
    found = F.transform("__found", lambda x: F.struct(x["rule"].alias("rule"), x["start"].alias("start"), x["end"].alias("end")))
    return (keyed.join(hits, "__blob", "left")
            .withColumn("findings", F.coalesce(found, F.array().cast(f"array<{FINDING}>"))).drop("__blob", "__found"))


def spans_text(findings: Column) -> Column:
    """Findings as comma-joined kind:start:end."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(
        ":", F.split_part(x["rule"], F.lit("@"), F.lit(1)), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mark``; overlapping findings become one mark."""
    marked, restored = set_aside(docs, "text")
    found = findings_by_path(marked, ledger, rules)
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at"))
    cut = F.aggregate("findings", start, lambda s, x: F.struct(
        F.when(x["start"] >= s["at"], F.concat(s["kept"], F.substring("text", (s["at"] + 1).cast("int"),
                                                                      (x["start"] - s["at"]).cast("int")), F.lit(mark)))
        .otherwise(s["kept"]).alias("kept"), F.greatest(s["at"], x["end"]).alias("at")))
    text = F.concat(cut["kept"], F.substring("text", (cut["at"] + 1).cast("int"), F.length("text")))
    return restored(found.withColumn("text", F.when(F.size("findings") > 0, text).otherwise(F.col("text"))))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each of the ``documents``, counted by kind, with their places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = findings_by_path(docs, scratch_path(spark, "secret-ledger"))
    count = lambda rule: F.size(F.filter("findings", lambda x: x["rule"] == rule.key)).cast("long")
    spans = spans_text(F.col("findings"))
    return found.select("doc_id", count(ASSIGNMENT).alias("n_assign"), count(ACCESS_KEY).alias("n_access"),
                        count(HEX_KEY).alias("n_hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
