"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, folder) that returns a DataFrame: weak texts go, one document of each
near-duplicate group stays, documents with benchmark passages go, secrets are blanked out, and the rest is packed.
The stages before the last return the columns of ``documents``, also extra ones of any name. ``run`` stores each stage's rows
for the next. Null, empty and very short texts fail the quality rules. Of repeated rows and repeated texts one stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm import decontamination, near_duplicates, packing, quality, secret_scan
from waitlens.session import scratch_path, stored

#: Most documents in a training sequence, and most attention (summed squared lengths) in one that is shared. A document above
#: that gets its own sequence.
MAX_DOCUMENTS, MAX_ATTENTION = 32, 2048 ** 2 * 9 // 10


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials inside the texts; n_chars follows the new text."""
    clean = secret_scan.redact_secrets(docs, scratch_path(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences of 2048 tokens within the limits above.

    The pieces of a sequence lie together and in order, so a trainer reads them without another shuffle.
    """
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER),
                                    max_documents=MAX_DOCUMENTS, max_attention=MAX_ATTENTION)
    return pieces.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


STAGES = [("quality rules", keep_good), ("near-duplicates", keep_one_of_each_group),
          ("benchmark decontamination", drop_benchmark_passages), ("secret scan", blank_secrets), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, folder), name.replace(" ", "-"))
    return rows
