"""Load sheet rows as they land: Structured Streaming with one audited load per file.

Each micro-batch

1. stores its rows under the target as ``landed_rows/batch=<id>`` (overwritten if the batch is replayed, so replays add
   nothing), dealt out over many tasks, and lists the files that it brought rows of,
2. loads every file with rows that no load has seen yet, once a micro-batch brings no more of it.

A file whose rows span consecutive micro-batches is therefore one load, and files may land in any order. Rows that arrive for
a file already loaded make it load again as a whole; the earlier load is retired first, so its rows are no longer visible. A
micro-batch reads only the rows of those that brought the files that it loads. After a stop the next run resumes at the stream's checkpoint and
redoes any load that did not end. ``finish_stream_load`` loads what the last micro-batch left, once the input is whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waitlens import schema as S
from waitlens.operators.audit import load_audit_state
from waitlens.operators.staging import FILE_KEYS, load_id_of
from waitlens.plans.etl import LEDGER, LEDGER_SCHEMA, load_events, load_outcomes, read_or_empty, run_workbook_load
from waitlens.session import stored
from waitlens.sources.warehouse import Warehouse

LANDED, FILES, LOADED = "landed_rows", "landed_files", "loaded_files"
FILES_SCHEMA, LOADED_SCHEMA = "load_key string, batch bigint", "load_key string, seen bigint"


def _file_key() -> Column:
    return load_id_of(F.col("source_file"), F.col("file_modified_at")).alias("load_key")


def _landed_rows(spark: SparkSession, target_root: str, batches: list[int]) -> DataFrame:
    """The stored rows of some micro-batches, whatever folders lie below theirs."""
    folders = [f"{target_root}/{LANDED}.parquet/batch={batch}" for batch in batches]
    return spark.read.schema(S.SHEET_ROWS_SCHEMA).option("recursiveFileLookup", "true").parquet(*folders)


def _landed_files(spark: SparkSession, target_root: str) -> DataFrame:
    return read_or_empty(spark, f"{target_root}/{FILES}.parquet", FILES_SCHEMA)


def _pending_files(spark: SparkSession, target_root: str, still_landing: int | None) -> DataFrame:
    """Files with rows from a later batch than any load of them has seen, but for those of the batch ``still_landing``."""
    landed = _landed_files(spark, target_root).groupBy("load_key").agg(F.max("batch").alias("seen"))
    loaded = read_or_empty(spark, f"{target_root}/{LOADED}.parquet", LOADED_SCHEMA).groupBy("load_key").agg(F.max("seen").alias("before"))
    pending = landed.join(loaded, "load_key", "left").where("before is null or seen > before")
    return pending if still_landing is None else pending.where(F.col("seen") != still_landing)


def _retire_loads(spark: SparkSession, target_root: str, files: DataFrame) -> None:
    """Close the completed loads of ``files``, whose rows are about to be loaded again with those that came late."""
    audit_path = f"{target_root}/{S.AUDIT}.parquet"
    state = load_audit_state(read_or_empty(spark, audit_path, S.AUDIT_SCHEMA)).where("load_status = 'completed'")
    ledger = read_or_empty(spark, f"{target_root}/{LEDGER}.parquet", LEDGER_SCHEMA).select("load_key", "load_id")
    old = stored(state.join(ledger, "load_id").join(files, "load_key", "left_semi").drop("load_key")
                 .withColumn("load_status", F.lit("failed")), "retired-loads")
    load_events(old, "failed", F.localtimestamp()).withColumn(
        "error_message", F.lit("Load replaced: more rows of its file arrived")).write.mode("append").parquet(audit_path)


def _load_pending(spark: SparkSession, wh: Warehouse, target_root: str, still_landing: int | None = None) -> None:
    pending = stored(_pending_files(spark, target_root, still_landing), "pending-files")
    brought = _landed_files(spark, target_root).join(pending, "load_key", "left_semi")
    batches = [r.batch for r in brought.select("batch").distinct().collect()]
    if not batches:
        return
    _retire_loads(spark, target_root, pending.select("load_key"))
    rows = _landed_rows(spark, target_root, batches).withColumn("load_key", _file_key()).join(pending.select("load_key"), "load_key", "left_semi")
    run_workbook_load(rows.select(*S.SHEET_ROWS_SCHEMA.names), wh, target_root)
    pending.select("load_key", "seen").write.mode("append").parquet(f"{target_root}/{LOADED}.parquet")


def _batch_handler(wh: Warehouse, target_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{target_root}/{LANDED}.parquet/batch={batch_id}"
        # A micro-batch may be one large file. Dealing its rows out keeps every task small, here and when they are loaded.
        batch.hint("rebalance", *FILE_KEYS).write.mode("overwrite").parquet(path)
        files = _landed_rows(spark, target_root, [batch_id]).select(*FILE_KEYS).distinct().select(_file_key())
        files.write.mode("overwrite").parquet(f"{target_root}/{FILES}.parquet/batch={batch_id}")
        _load_pending(spark, wh, target_root, batch_id)
    return handle


def load_stream(rows: DataFrame, wh: Warehouse, target_root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Load a stream of sheet rows, such as ``follow_workbooks`` gives; with ``available_now`` it stops once the input is consumed."""
    writer = (rows.writeStream.foreachBatch(_batch_handler(wh, target_root))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_stream_load(spark: SparkSession, landing_dir: str, wh: Warehouse, target_root: str,
                      checkpoint_dir: str, files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files of sheet rows that land in ``landing_dir``."""
    stream = (spark.readStream.schema(S.SHEET_ROWS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))
    return load_stream(stream, wh, target_root, checkpoint_dir, available_now)


def finish_stream_load(spark: SparkSession, wh: Warehouse, target_root: str) -> DataFrame:
    """Load the files of the last micro-batch and return every file's outcome."""
    _load_pending(spark, wh, target_root)
    return load_outcomes(spark, target_root)
