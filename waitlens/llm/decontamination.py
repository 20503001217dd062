"""Find benchmark passages in a training corpus with a positional inverted index.

The benchmark's items are cut into windows of consecutive words. The corpus frequency of every benchmark word is counted,
and each window is looked up by its rarest words only. The index stores their postings: document, position and the
words around it. Subtracting a word's place in the window from its position gives the start that the posting speaks
for; starts on which all of a window's rare words agree are candidates, and the stored neighbours confirm the phrase.
Common words thus never have postings, and the corpus text is never shuffled.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.llm.rows import digest_of_row
from waitlens.session import stored

#: Everything but digits, letters and characters beyond ASCII separates words (after lower-casing).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Files for a table of benchmark words. Spark judges by file sizes whether a join can broadcast, and many tiny files weigh more
#: than their words.
FILES = 8


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of the items (item_id, text): window (its words) and item_ids. Shorter items are one window."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    return (words.select("item_id", F.explode(F.expr(f"""
                transform(sequence(1, greatest(1, size(words) - {size - 1})), i -> slice(words, i, {size}))""")).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def rare_terms(docs: DataFrame, windows: DataFrame, lists: int) -> DataFrame:
    """The ``lists`` rarest words of each window by their count in ``docs``: term, window, item_ids, place, rank, n_terms.

    Windows with a word that ``docs`` lack altogether are left out.
    """
    places = windows.select("window", "item_ids", F.posexplode("window").alias("place", "term"))
    vocabulary = stored(places.select("term").distinct().coalesce(FILES), "benchmark-words")
    counts = (docs.select(F.explode(words_of(F.col("text"))).alias("term")).join(vocabulary, "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    counted = (places.groupBy("window", "item_ids", "term").agg(F.min("place").alias("place")).join(counts, "term", "left")
               .withColumn("n", F.coalesce("n", F.lit(0))))
    within = Window.partitionBy("window")
    ranked = (counted.withColumn("rank", F.row_number().over(within.orderBy("n", "term")))
              .withColumn("least", F.min("n").over(within)).where((F.col("least") > 0) & (F.col("rank") <= lists)))
    return ranked.select("term", "window", "item_ids", "place", "rank", F.count("*").over(within).alias("n_terms"))


def neighbours(terms: DataFrame) -> DataFrame:
    """For each term the words ``beside`` it in its windows, and whether it is a whole window ``alone``."""
    beside = F.expr("array_compact(array(get(window, place - 1), get(window, place + 1)))")
    return (terms.select("term", (F.size("window") == 1).alias("alone"), F.explode_outer(beside).alias("word"))
            .groupBy("term").agg(F.collect_set("word").alias("beside"), F.max("alone").alias("alone")))


def build_postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings of ``terms`` (term) in ``docs`` (doc, text): term, doc, position, at and near.

    ``near`` holds the words up to ``reach`` before and after the position, ``at`` the word's own place among them.
    With the columns of ``neighbours``, places where no phrase can match get no posting: neither word next to the term is
    beside it in any window. That index serves exact phrases only.
    """
    # The neighbours are cut out before the join: should the terms not fit a broadcast, no posting carries its whole text.
    each = (docs.select("doc", words_of(F.col("text")).alias("words")).select("doc", "words", F.posexplode("words").alias("position", "term"))
            .select("term", "doc", "position", F.expr("get(words, position - 1)").alias("previous"),
                    F.expr("get(words, position + 1)").alias("next"), F.expr(f"least(position, {reach})").alias("at"),
                    F.expr(f"slice(words, greatest(1, position + 1 - {reach}), least(position, {reach}) + 1 + {reach})").alias("near")))
    listed = each.join(terms, "term")
    if "beside" in terms.columns:
        listed = listed.where("alone or array_contains(beside, previous) or array_contains(beside, next)")
    return listed.select("term", "doc", "position", "at", "near")


def phrase_matches(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Exact occurrences of whole windows: doc, start, length (in words) and item_ids, dealt out by doc."""
    exact = F.expr("at >= place and slice(near, greatest(1, at - place + 1), size(window)) = window")
    keyed = terms.withColumn("key", F.unhex(F.md5(F.array_join("window", " "))))
    return (postings.join(keyed, "term").where(exact)
            .select("doc", (F.col("position") - F.col("place")).alias("start"), F.size("window").alias("length"), "key", "term",
                    "item_ids", "n_terms")
            .repartition("doc").groupBy("doc", "start", "length", "key", "item_ids", "n_terms")
            .agg(F.countDistinct("term").alias("agree")).where("agree = n_terms").drop("agree", "n_terms", "key"))


def proximity_matches(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Places where all words of a window lie, in any order, within the index's reach of its rarest one."""
    return (postings.join(terms.where("rank = 1"), "term").where("size(array_except(window, near)) = 0")
            .select("doc", "position", "window", "item_ids"))


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = 10, lists: int = 2, proximity: bool = False) -> DataFrame:
    """Benchmark passages in ``docs`` (doc_id, text): doc, n_hit and item_ids for each document with any.

    ``n_hit`` counts the document's words inside an occurrence of a window of ``size`` words. ``doc`` is
    the ``digest_of_row``. With ``proximity``, documents that hold all words of a window close together in any order are
    returned too, and ``near_ids`` names the items of such windows; this needs postings of every place of the rare words.
    """
    texts = docs.select(digest_of_row().alias("doc"), "text")
    terms = stored(rare_terms(texts, benchmark_windows(items, size), lists).coalesce(FILES), "rare-terms")
    looked_up = terms.select("term").distinct() if proximity else neighbours(terms)
    looked_up = stored(looked_up.coalesce(FILES), "looked-up-words")
    postings = stored(build_postings(texts, looked_up, size - 1), "postings")
    found = phrase_matches(postings, terms).groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"), F.collect_set("item_ids").alias("items"))
    # Spans come by start, so each adds the words after the furthest end so far.
    covered = F.expr("""aggregate(spans, struct(0 as n, 0 as upto), (s, x) -> struct(
                            s.n + greatest(0, x.start + x.length - greatest(s.upto, x.start)) as n,
                            greatest(s.upto, x.start + x.length) as upto)).n""")
    exact = found.select("doc", covered.cast("long").alias("n_hit"), F.array_distinct(F.flatten("items")).alias("item_ids"))
    if not proximity:
        return exact
    near = proximity_matches(postings, terms).groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("near_ids"))
    return near.join(exact, "doc", "full")


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all columns stay as they are."""
    hits = benchmark_hits(docs, items, size).select(F.col("doc").alias("__doc"))
    return docs.withColumn("__doc", digest_of_row()).join(hits, "__doc", "left_anti").drop("__doc")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far each of the ``documents`` holds passages of the ``benchmark`` items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    hits = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), proximity=True)
    items = F.coalesce(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    return (docs.select(digest_of_row().alias("doc"), "doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
            .join(hits, "doc", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"),
                    F.coalesce(F.size("near_ids"), F.lit(0)).cast("long").alias("n_near_items")))
