"""Secrets, shards and quality rules against plain Python."""

import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.odd_rows import documents, no_documents, odd_documents
from waitlens.llm import quality, secret_scan, sharding

#: Made-up credentials.
SECRETS = ['password = "hunter22"', "token: abc", "token: token: abcdefgh", "API_KEY='A1b2C3d4' é AKIA" + "Q7" * 9, "AKIA123",
           "0123456789abcdef" * 3, "deadbeef", "sEcReT:=x", "my passwd : 'p4ss.word' and secret=0123456789abcdef01234567"]


def plain_spans(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


def test_secrets_equal_plain_matches_and_only_new_texts_are_scanned(spark, scratch_dir):
    ledger = scratch_dir + "/ledger"
    docs = odd_documents(spark).union(documents(spark, SECRETS, range(100, 100 + len(SECRETS))))
    got = secret_scan.findings_by_path(docs, ledger)
    rows = got.select("text", secret_scan.spans_text(F.col("findings")).alias("spans")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.spans == plain_spans(r.text or "")
    scanned = spark.read.parquet(ledger).count()
    assert scanned == docs.where("length(text) > 0").select("text").distinct().count()
    more = docs.union(documents(spark, ["token = brand-new-one"], [500]))
    assert secret_scan.findings_by_path(more, ledger).where("size(findings) > 0 and doc_id = 500").count() == 1
    assert spark.read.parquet(ledger).count() == scanned + 1
    newer = (secret_scan.ASSIGNMENT, secret_scan.Rule("hex", "[0-9a-f]+", 0, 8, version=2))
    found = secret_scan.findings_by_path(more, ledger, newer).where("text = 'deadbeef'").first().findings
    assert [(f.rule, f.start, f.end) for f in found] == [("hex@2", 0, 8)]


def test_redaction_and_empty_table(spark, scratch_dir):
    docs = documents(spark, ["é token = 0123456789abcdef01234567 end", None, "clean"]).withColumn("findings", F.lit(1))
    rows = secret_scan.redact_secrets(docs, scratch_dir + "/a").orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["é [secret] end", None, "clean"]
    assert secret_scan.redact_secrets(no_documents(spark), scratch_dir + "/b").count() == 0


def test_shards_are_even_and_gapless(spark):
    docs = odd_documents(spark).union(documents(spark, ["copy"] * 500 + ["other"] * 300, [7] * 500 + [None] * 300))
    rows = sharding.assign_shards(docs, 5).collect()
    want = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(no_documents(spark), 5).count() == 0


def test_a_new_shard_moves_few_rows(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "cast(id as string) as text")
    before, after = (sharding.assign_shards(docs, n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (10, 11))
    moved = before.join(after, "doc_id").where("s10 <> s11").count()
    assert moved < 0.3 * 20000


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"), "n_repeat_words": len(repeated)}


def test_quality_measures_equal_plain_python(spark):
    docs = odd_documents(spark).union(documents(spark, ["a b c d e a b c d e f\n\n # x\nq\nq\n q", "\v\f a\x1cb |<> "]))
    docs = docs.union(spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select(*docs.columns))
    rows = quality.judge(docs.withColumn("kept", F.lit("clash"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = plain_measures(r.text)
        assert {k: r[k] for k in want} == want, repr(r.text)
        failed = want["n_words"] < 10 or 100 * want["n_repeat_words"] > 20 * want["n_words"]
        assert r.base_failed == failed and not (failed and r.kept)
    assert quality.judge(no_documents(spark)).count() == 0


def test_the_order_of_rules_does_not_change_verdicts(spark, monkeypatch):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    verdicts = []
    for order in ([0, 1, 2, 3, 4], [4, 3, 2, 1, 0]):
        monkeypatch.setattr(quality, "rule_order", lambda *_, o=order: o)
        verdicts.append({r.doc_id: r.kept for r in quality.judge(docs).collect()})
    assert verdicts[0] == verdicts[1]


def test_rules_tell_junk_from_prose(spark):
    prose = "The committee met on Tuesday to hear the report, and then it agreed (after some debate) to publish it. "
    junk = ["buy$$$ now### this%%% offer&&& ends*** soon$$$ so### hurry%%% and&&& click*** here$$$", "a | menu | of | links | home | next | "
            "last | news | help | more | terms", "CALL NOW!! THE BEST OFFER!! YOU EVER SAW!! ONLY TODAY!! AND NEVER AGAIN!!"]
    rows = quality.judge(documents(spark, [prose, *junk])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False, False, False]


def test_equal_header_and_footer_do_not_condemn_a_text(spark):
    body = "The committee met on Tuesday to hear the report, and then it agreed (after some debate) to publish it."
    texts = [f"Town notes\n{body}\nTown notes", f"{body}\nÉté\n{body}"]
    row = quality.judge(documents(spark, texts[:1])).first()
    assert (row.n_dup_lines, row.kept) == (1, True)
    assert quality.repeated_line_share(quality.Texts(pa.array(texts, pa.large_string()))).tolist() == [False, True]
