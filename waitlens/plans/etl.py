"""Audited, all-or-nothing loads of landed sheet rows into the fact table, one load per file.

A load is identified by its file and modification time (the load key). Each
attempt gets its own load_id, recorded with the key in a ledger. The fact
table and the audit log are append-only Parquet tables:

1. an ``in_progress`` event per load is appended,
2. the rows of loads that pass their checks are appended, partitioned by year,
3. a ``completed`` or ``failed`` event per load is appended.

Readers see a load's rows only once its latest event is ``completed``, so a
failed or interrupted attempt leaves no visible rows, and a redo (under a new
load_id) cannot double-count. A key whose load completed is never loaded again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens import schema as S
from waitlens.operators.audit import load_audit_state
from waitlens.operators.mapping import map_dimension_keys
from waitlens.operators.staging import FILE_KEYS, load_id_of, staged_with_flags
from waitlens.sources.warehouse import Warehouse, broadcast_if_small

LEDGER = "load_ledger"
OUTCOMES = "load_outcomes"
REJECTED = "rejected_rows"
MAX_REGION_LENGTH = 100
# Above this many files per run the per-file table is joined with a shuffle.
FILES_BROADCAST_ROWS = 1_000_000

OUTCOME_COLUMNS = ("source_file", "file_modified_at", "records_processed", "records_filtered",
                   "records_inserted", "records_failed", "load_status")


def plan_rows(sheet: DataFrame, wh: Warehouse) -> DataFrame:
    """Non-blank distinct sheet rows, staged and mapped, with per-row load flags and the load key."""
    rows = map_dimension_keys(staged_with_flags(sheet), wh)
    ok = F.col("year_ok") & (F.col("status") == "accepted")
    too_large = F.col("indicator_result").isNotNull() & F.col("indicator_result").try_cast("decimal(10,2)").isNull()
    bad = ok & ((F.col("indicator_result") < 0) | too_large | (F.char_length("region_name") > MAX_REGION_LENGTH))
    return (rows.withColumn("row_ok", ok).withColumn("row_bad", bad)
            .withColumn("load_key", load_id_of(F.col("source_file"), F.col("file_modified_at"))))


def plan_outcomes(rows: DataFrame) -> DataFrame:
    """Per file: processed, filtered, inserted and failed counts and the resulting status."""
    agg = rows.groupBy("load_key", *FILE_KEYS).agg(
        F.count(F.lit(1)).alias("records_processed"),
        F.count(F.when(~F.col("year_ok"), 1)).alias("records_filtered"),
        F.count(F.when(F.col("year_ok") & ~F.col("row_ok"), 1)).alias("_rejected"),
        F.count(F.when(F.col("row_ok"), 1)).alias("_mapped"),
        F.max(F.col("row_bad")).alias("_bad"))
    failed = F.col("_bad")
    return agg.select(
        "load_key", *FILE_KEYS, "records_processed", "records_filtered",
        F.when(failed, F.lit(0).cast("bigint")).otherwise(F.col("_mapped")).alias("records_inserted"),
        (F.col("_rejected") + F.when(failed, F.col("_mapped")).otherwise(F.lit(0))).alias("records_failed"),
        F.when(failed, "failed").otherwise("completed").alias("load_status"))


def with_blank_files(outcomes: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add the files that have blank rows only: completed loads of nothing."""
    files = sheet.select(*FILE_KEYS).distinct().withColumn("load_key", load_id_of(*map(F.col, FILE_KEYS)))
    counts = [c for c in outcomes.columns if c.startswith("records_")]
    return (files.join(outcomes.drop(*FILE_KEYS), "load_key", "left")
            .select("load_key", *FILE_KEYS, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    F.coalesce("load_status", F.lit("completed")).alias("load_status")))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or no rows if it has not been written yet; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


LEDGER_SCHEMA = "load_key string, load_id string, source_file string, file_modified_at timestamp_ntz"
OUTCOME_SCHEMA = ("load_key string, load_id string, source_file string, file_modified_at timestamp_ntz, "
                  "records_processed bigint, records_filtered bigint, records_inserted bigint, "
                  "records_failed bigint, load_status string")


def decided_keys(spark: SparkSession, target_root: str, statuses=("completed",)) -> DataFrame:
    """Load keys of the target warehouse whose load ended with one of ``statuses``."""
    ledger = read_or_empty(spark, f"{target_root}/{LEDGER}.parquet", LEDGER_SCHEMA)
    audit = read_or_empty(spark, f"{target_root}/{S.AUDIT}.parquet", S.AUDIT_SCHEMA)
    done = load_audit_state(audit).filter(F.col("load_status").isin(*statuses)).select("load_id")
    return ledger.join(done, "load_id").select("load_key").distinct()


def load_events(loads: DataFrame, status: str, at, duration: int | None = None) -> DataFrame:
    final = status != "in_progress"
    error = (F.when(F.col("load_status") == "failed",
                    F.lit("Load rejected: a mapped row has a negative or oversized result or a region name over 100 characters"))
             if final else F.lit(None).cast("string"))
    return loads.select(
        "load_id", F.lit(at).cast("timestamp_ntz").alias("load_timestamp"), "source_file",
        F.col("records_processed").cast("bigint"),
        (F.col("records_inserted") if final else F.lit(None)).cast("bigint").alias("records_inserted"),
        (F.lit(0) if final else F.lit(None)).cast("bigint").alias("records_updated"),
        (F.col("records_failed") if final else F.lit(None)).cast("bigint").alias("records_failed"),
        (F.col("load_status") if final else F.lit("in_progress")).alias("load_status"),
        error.alias("error_message"),
        F.lit(duration).cast("int").alias("load_duration_seconds"))


def run_workbook_load(sheet: DataFrame, wh: Warehouse, target_root: str, run_id: str | None = None) -> DataFrame:
    """Load every file of ``sheet`` into the tables under ``target_root``; return each file's outcome.

    Files whose load already completed are reported with their counts and are
    not written again. Mapped rows are checkpointed once (to the session's
    shared checkpoint folder) so counting, the write and the audit agree.
    """
    spark = sheet.sparkSession
    run_id = run_id or uuid.uuid4().hex
    started = time.time()
    now = F.localtimestamp()
    rows = plan_rows(sheet, wh).checkpoint(eager=True)
    outcomes = with_blank_files(plan_outcomes(rows), sheet).checkpoint(eager=True)
    done = decided_keys(spark, target_root)
    to_run = (outcomes.join(done, "load_key", "left_anti")
              .withColumn("load_id", load_id_of(F.col("source_file"), F.col("file_modified_at"), F.lit(run_id)))
              .checkpoint(eager=True))
    to_run.select("load_key", "load_id", *FILE_KEYS).write.mode("append").parquet(f"{target_root}/{LEDGER}.parquet")
    audit_path = f"{target_root}/{S.AUDIT}.parquet"
    load_events(to_run, "in_progress", now).write.mode("append").parquet(audit_path)
    try:
        good = broadcast_if_small(to_run.filter(F.col("load_status") == "completed").select("load_key", "load_id"),
                                  FILES_BROADCAST_ROWS)
        fact = rows.filter(F.col("row_ok")).join(good, "load_key").select(
            load_id_of(F.col("load_id"), F.col("source_row")).alias("wait_time_id"),
            "province_id", "procedure_id", "metric_id", "reporting_level_id", "data_year",
            F.col("indicator_result").try_cast("decimal(10,2)").alias("indicator_result"),
            F.lit(False).alias("is_estimate"), "data_quality_flag", "region_name",
            now.alias("created_at"), now.alias("updated_at"), "load_id")
        fact.write.mode("append").partitionBy("data_year").parquet(f"{target_root}/{S.FACT}.parquet")
        rejected = rows.filter(F.col("year_ok") & ~F.col("row_ok")).join(
            broadcast_if_small(to_run.select("load_key", "load_id"), FILES_BROADCAST_ROWS), "load_key")
        rejected.select("load_id", *FILE_KEYS, "source_row", F.col("status").alias("error_message")).write.mode(
            "append").parquet(f"{target_root}/{REJECTED}.parquet")
    except Exception as exc:
        failed = to_run.withColumn("load_status", F.lit("failed"))
        load_events(failed, "failed", now, int(time.time() - started)).withColumn(
            "error_message", F.lit(f"Load aborted: {type(exc).__name__}: {exc}")).write.mode(
            "append").parquet(audit_path)
        raise
    # The outcome comes first: a load that stops between the two is not completed, so it runs and reports again.
    to_run.select("load_key", "load_id", *OUTCOME_COLUMNS).write.mode("append").parquet(
        f"{target_root}/{OUTCOMES}.parquet")
    load_events(to_run, "final", now, int(time.time() - started)).write.mode("append").parquet(audit_path)
    return outcomes.select(*OUTCOME_COLUMNS)


def load_outcomes(spark: SparkSession, target_root: str) -> DataFrame:
    """The latest recorded outcome of every load key of the target warehouse."""
    rec = read_or_empty(spark, f"{target_root}/{OUTCOMES}.parquet", OUTCOME_SCHEMA)
    audit = read_or_empty(spark, f"{target_root}/{S.AUDIT}.parquet", S.AUDIT_SCHEMA)
    state = load_audit_state(audit).select("load_id", F.col("last_event_at"))
    latest = rec.join(state, "load_id").groupBy("load_key").agg(
        F.max(F.struct("last_event_at", *OUTCOME_COLUMNS)).alias("_o"))
    return latest.select(*[F.col(f"_o.{c}").alias(c) for c in OUTCOME_COLUMNS])


def etl_run_totals(outcomes: DataFrame) -> DataFrame:
    """One row of a run's overall counts from its per-file outcomes."""
    return outcomes.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
                          ("records_processed", "records_filtered", "records_inserted", "records_failed")],
                        F.count(F.when(F.col("load_status") == "completed", 1)).alias("loads_completed"),
                        F.count(F.when(F.col("load_status") == "failed", 1)).alias("loads_failed"))


def close_stalled_loads(spark: SparkSession, target_root: str, stalled: DataFrame) -> None:
    """Append a 'failed' event for each stalled load and queue its file to be loaded again."""
    now = F.localtimestamp()
    stalled.select(
        "load_id", now.cast("timestamp_ntz").alias("load_timestamp"), "source_file",
        F.lit(None).cast("bigint").alias("records_processed"), F.lit(None).cast("bigint").alias("records_inserted"),
        F.lit(None).cast("bigint").alias("records_updated"), F.lit(None).cast("bigint").alias("records_failed"),
        F.lit("failed").alias("load_status"), F.lit("Closed after a stop: load left in progress").alias("error_message"),
        F.lit(None).cast("int").alias("load_duration_seconds")).write.mode("append").parquet(
        f"{target_root}/{S.AUDIT}.parquet")
    stalled.select("source_file", "load_id", now.alias("queued_at")).write.mode("append").parquet(
        f"{target_root}/reload_queue.parquet")
